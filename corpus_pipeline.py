"""From raw documents to packed training batches.

Each stage takes (spark, docs, base), where base holds the tables, and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.mixing import draw_mix
from parkstream.llm.ngram_join import ngram_components
from parkstream.llm.packing import pack_texts
from parkstream.llm.quality import GOOD_FROM, with_quality
from parkstream.llm.tables import stored, table
from parkstream.llm.toxicity import TOXIC_FROM, with_toxicity


def row_key() -> Column:
    """A key of the row's id and text, so that decisions also reach rows without an id, or with another row's."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")), 1)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return with_quality(docs, docs, table(spark, base, "labels"), "__quality").filter(F.col("__quality") >= GOOD_FROM).drop("__quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are not found toxic."""
    return with_toxicity(docs, docs, table(spark, base, "labels"), "__toxicity").filter(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def one_per_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the least doc_id of each group of near copies: texts that share at least
    80% of their 5-word runs, so that a few changed words in a text do not make it a new one.
    A document without an id goes by its key. Rows that share an id stay or go together."""
    key = F.coalesce(F.col("doc_id").cast("long"), row_key())
    repeated = ngram_components(docs.withColumn("doc_id", key), size=5, percent=80).filter(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("__key")).distinct()
    # Stored first, so that Spark knows how few ids there are and need not shuffle the texts to drop them.
    return docs.withColumn("__key", key).join(stored(repeated, "repeated-documents"), "__key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Bucket, batch and slot of every document of the mix."""
    return pack_texts(docs)


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near copies", one_per_group), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the table `documents`."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
