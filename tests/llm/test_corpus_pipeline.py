"""Stages of the corpus pipeline on small invented documents."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from parkstream.llm import mixing
from parkstream.llm.mixing import draw_mix
from parkstream.llm.packing import BATCH_TOKENS, pack


def test_near_copies_with_a_few_changed_words_leave_one(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [w + "x" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 five-word runs are shared
    other = [w + "x" if i in (20, 40, 60, 80) else w for i, w in enumerate(words)]  # 76 of 116
    docs = spark.createDataFrame([(4, " ".join(words), "a"), (9, " ".join(changed), "a"), (7, " ".join(other), "b")], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_per_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [4, 7]


def test_every_stage_decides_on_rows_without_an_id(spark, data_dir):
    """The test's own documents: labelled ones of the small table, repeated without ids and under one id."""
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    anonymous = docs.withColumn("doc_id", F.lit(None).cast("long"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic):
        kept = stage(spark, docs.unionByName(anonymous), base)
        assert kept.columns == docs.columns
        named = {r["text"] for r in kept.filter("doc_id IS NOT NULL").collect()}
        assert named == {r["text"] for r in kept.filter("doc_id IS NULL").collect()} and 0 < len(named) < docs.select("text").distinct().count()
    kept = corpus_pipeline.one_per_group(spark, docs.unionByName(anonymous), base)
    assert kept.filter("doc_id IS NULL AND text RLIKE '[^ \\\\s]'").count() == 0 and kept.filter("doc_id IS NOT NULL").count() > 500


def test_mix_and_pack_keep_other_columns_and_rows_without_an_id(spark):
    rows = [(None if i % 5 == 0 else i, f"one two three {i} " * 5, "ab"[i % 2], i, i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pattern int, bucket int, place int")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and {r["pattern"] for r in mixed.collect()} == set(range(40)) and mixed.count() > 50
    assert corpus_pipeline.pack(spark, mixed, "").count() == mixed.count()
    sized = docs.withColumn("length", F.length("text"))
    assert pack(sized).count() == 40 and "place" in pack(sized).columns


def test_the_whole_run_packs_what_the_stages_keep(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    ids = {r["doc_id"] for r in packed.select("doc_id").collect()}
    documents = {r["doc_id"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id").collect()}
    assert ids and ids < documents
    per_batch = packed.groupBy("bucket", "batch").agg(F.sum("padded_length").alias("tokens"), F.count("*").alias("rows")).collect()
    assert all(r["tokens"] <= BATCH_TOKENS or r["rows"] == 1 for r in per_batch)


def test_texts_are_not_shuffled_to_drop_or_draw_documents(spark, data_dir):
    """Long texts in a shuffle took an executor's memory; only ids, sizes and counts may be dealt out."""
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic, corpus_pipeline.one_per_group):
        plan = stage(spark, docs, base)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan, stage.__name__


def test_the_mix_draws_each_document_as_often_as_it_is_taken(spark):
    """Made-up documents, some without words, an id or a source, some sharing an id."""
    rows = [(None if i % 9 == 0 else i // 2 if i % 4 == 0 else i, None if i % 11 == 0 else "" if i % 7 == 0 else "w " * (1 + i % 13), [None, "a", "b", "c"][i % 4]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {}
    for r in mixing._mixed(docs)[0].collect():
        taken[r["doc_id"], r["source"]] = max(taken.get((r["doc_id"], r["source"]), 0), r["copies"])
    drawn = Counter(tuple(r) for r in draw_mix(docs).collect())
    assert drawn == +Counter({row: n * taken[row[0], row[2]] for row, n in Counter(rows).items()})
    assert set(taken.values()) == {0, 1, 2}
