"""Mix overlapping sources to target weights with a minimum-cost flow."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table
from parkstream.llm.wordspans import word_slices
from parkstream.operators.sequential import Scan, keyed_scan

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SEED = 17


def with_word_counts(docs: DataFrame, out: str = "size") -> DataFrame:
    """Replace the column `text` by the number of its words (null: 0)."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, words.n_texts) for c in kept] + [pa.array(words.counts, pa.int64())], names=[*kept, out])

    schema = docs.select(*kept, F.lit(0).cast("long").alias(out)).schema
    return docs.mapInArrow(run, schema)


def capped_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, cap: float = MAX_PASSES) -> dict[str | None, float]:
    """Split `share` of all words over the sources: by weight, repeating `weights` along the sources
    in code-point order (null last). What exceeds `cap` times a source's size is shared again by
    weight among the others, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > cap * sizes[s]]
        for s in full or open_:
            targets[s] = float(cap * sizes[s]) if full else left * weight[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int = MAX_PASSES) -> list[dict[int, int]]:
    """Words that each membership pattern gives to each of its sources, at the least total cost.

    Pattern p can give capacity[p] words per pass to the sources members[p]; its k-th pass costs k
    per word, so patterns are repeated evenly and only where fresh words run out. Quotas are
    filled as far as possible. Augments along cheapest paths of the residual network.
    """
    n, m = len(capacity), len(quotas)
    start, end = n + m, n + m + 1
    head: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(n + m + 2)]

    def arc(a: int, b: int, c: int, price: int) -> int:
        for x, y, r, p in ((a, b, c, price), (b, a, 0, -price)):
            arcs[x].append(len(head))
            head.append(y), room.append(r), cost.append(p)
        return len(head) - 2

    for p in range(n):
        for k in range(passes):
            arc(start, p, capacity[p], k)
    given = [{s: arc(p, n + s, capacity[p] * passes, 0) for s in members[p]} for p in range(n)]
    for s in range(m):
        arc(n + s, end, quotas[s], 0)
    while True:
        dist, by, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for e in arcs[a]:
                b = head[e]
                if room[e] > 0 and dist[a] + cost[e] < dist.get(b, 1 << 60):
                    dist[b], by[b] = dist[a] + cost[e], e
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if end not in dist:
            return [{s: room[e ^ 1] for s, e in own.items() if room[e ^ 1]} for own in given]
        path, at = [], end
        while at != start:
            path.append(by[at])
            at = head[by[at] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def _place(seed: int, doc_id: Column) -> Column:
    """Where a document stands in the seeded order."""
    return F.xxhash64(F.lit(seed), doc_id)


def mix_sources(docs: DataFrame, targets: Mapping[str | None, float], passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """Choose documents so that each source gets its target number of words.

    `docs` holds doc_id, size (words) and sources (array of the sources the document belongs to; null
    is a source too). Sizes are summed per membership pattern, `route` decides how many words each
    pattern gives to each source, and documents fill these amounts in a seeded order, whole and at
    most `passes` times. A source misses its target by less than one document per pattern, or by
    what its documents lack. Returns the rows with `copies` (times the mix takes the document) and
    `taken` (copies * size); documents of size 0 get none. Only the pattern sums, one row per
    membership pattern, reach the driver. The same rows and seed give the same mix.
    """
    docs = docs.withColumn("__pattern", F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))), {"ignoreNullFields": "false"}))
    patterns = docs.groupBy("__pattern").agg(F.sum("size").cast("long").alias("size"), F.first("sources").alias("sources")).orderBy("__pattern").collect()
    names = list(targets)
    at = {s: i for i, s in enumerate(names)}
    flows = route([r["size"] or 0 for r in patterns], [sorted({at[s] for s in r["sources"] or () if s in at}) for r in patterns], [round(targets[s]) for s in names], passes)
    plan = docs.sparkSession.createDataFrame([(r["__pattern"], int(r["size"] or 0), sum(f.values())) for r, f in zip(patterns, flows)], "__pattern string, __pass_size long, __wanted long")
    # Lay the documents of a pattern in a row, once per pass; the mix takes what lies before `wanted`.
    laid = keyed_scan(docs.withColumn("__place", _place(seed, F.col("doc_id"))), ["__pattern"], ["__place", "doc_id", "size"], F.shiftright("__place", 52), [Scan("__before", "sum", F.col("size"))])
    middle = F.col("__before") + F.col("size") / 2
    copies = sum((F.when(middle + F.col("__pass_size") * k < F.col("__wanted"), 1).otherwise(0) for k in range(passes)), F.lit(0))
    return (laid.join(plan, "__pattern").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size")).drop("__pattern", "__place", "__before", "__pass_size", "__wanted"))


def _mixed(docs: DataFrame, seed: int = SEED) -> tuple[DataFrame, list[tuple[str | None, int, float]]]:
    sized = stored(with_word_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))), "document-sizes")
    sizes = {r["source"]: int(r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = capped_targets(sizes)
    return mix_sources(sized.withColumn("sources", F.array("source")), targets, seed=seed), [(s, sizes[s], targets[s]) for s in sizes]


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix `docs(doc_id, text, source)` by the repeating weights 3, 1, 2 of its sources to 150% of all words.

    Returns per row: doc_id, size (words of the text, null: 0), source_size (words of its source),
    target (words the mix should take from that source) and taken (words it takes from this
    document, repeats counted). One row per source reaches the driver. Rows with a null source form a source
    of their own; repeated rows count as documents of their own.
    """
    mixed, sources = _mixed(docs)
    targets = docs.sparkSession.createDataFrame(sources, "name string, source_size long, target double")
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_size", "target", "taken")


def draw_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of the mix: every row of `docs` as often as the mix takes it. Rows that share doc_id
    and source are taken equally often.

    The mix takes the documents of a source from the front of its seeded order. So one row per source,
    with the last place taken in each pass, tells how often a document is taken, and texts are not shuffled."""
    mixed, _ = _mixed(docs, seed)
    at = lambda doc_id: F.struct(_place(seed, doc_id).alias("place"), doc_id.alias("doc_id"))
    last = [F.max(F.when(F.col("copies") > k, at(F.col("doc_id")))).alias(f"last{k}") for k in range(MAX_PASSES)]
    taken = mixed.filter("copies > 0").groupBy("source").agg(*last)
    doc_id, source = F.col("d.doc_id").cast("long"), F.col("d.source").cast("string")
    copies = sum((F.when(at(doc_id) <= F.col(f"t.last{k}"), 1).otherwise(0) for k in range(MAX_PASSES)), F.lit(0))
    same_source = source.eqNullSafe(F.col("t.source"))
    with_words = F.coalesce(F.col("d.text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    drawn = docs.alias("d").filter(with_words).join(F.broadcast(taken.alias("t")), same_source).withColumn("__copies", copies).filter("__copies > 0")
    # A row without words is taken only along with others of its doc_id and source.
    times = mixed.filter("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("__copies"))
    blank = docs.alias("d").filter(~with_words).join(times.alias("t"), doc_id.eqNullSafe(F.col("t.doc_id")) & same_source)
    rows = drawn.select("d.*", "__copies").unionByName(blank.select("d.*", "__copies"))
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_documents(table(spark, base, "documents"))
