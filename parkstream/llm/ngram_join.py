"""Documents whose word n-gram sets overlap by at least a given Jaccard similarity.

The join is a sparse matrix product of documents by n-grams, kept small by exact bounds:

1. Documents with equal sets form one class; only classes are compared.
2. Any two classes that link share an n-gram among the first `n - ceil(t n) + 1` of each (rarest
   first). Only those columns of the incidence matrix are multiplied, equal columns once, and
   products whose set sizes rule out a link are discarded.
3. Per class, the parity of its n-grams in 1,024 buckets is kept. Two parities differ in no more
   bits than the sets differ in members, so pairs beyond the allowed difference are discarded;
   first by this parity, then by one of 16,384 buckets.
4. The overlap of each pair left is counted over the whole sets, nearest pairs first; pairs that
   have come into one group by then are passed over.

Large groups of near copies are first tied to a few hubs by links counted the same way; the product
is then taken only between different hubs, because links inside one hub cannot change the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.components import components
from parkstream.llm.tables import stored, table
from parkstream.llm.wordspans import Words, mix, word_slices

PARITY_BITS = 1024
# Parity of the sets that are about to be compared whole: long texts fill the narrow one.
WIDE_BITS = 1 << 14
ID_BITS = 1 << 23
ANCHORS = 4
# Rounds in which hubs merge over their nearest pairs before all other pairs are counted.
MERGES = 1
# A task counts so many n-grams at once when it looks for those that several texts share.
COUNTED_AT_ONCE = 1 << 22
# Bound of the table of frequent n-grams sent to the tasks (10 bytes each). It only orders
# n-grams, so its size changes the work and never the links.
MAX_FREQUENT = 1 << 18
_STEPS = np.random.default_rng(7).integers(1, 2**62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams; a shorter text is one n-gram."""
    h = words.hashes(lower=True)
    grams = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for j in range(size):
        grams += h[j : j + len(grams)] * _STEPS[j]
    grams = mix(grams)
    bounds = words.first_word.tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            s = np.sort(grams[a : b - size + 1])
            keep = np.ones(len(s), bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            yield mix((h[a:b] * _STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def _class(s: np.ndarray) -> int:
    """One number per distinct set."""
    return int(mix(s.sum(keepdims=True) * np.uint64(3) + mix(s ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(s)))[0].astype(np.int64))


def _parity(s: np.ndarray, bits: int) -> np.ndarray:
    """For each of `bits` buckets, whether it holds an odd number of members."""
    return np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def _signed(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values or [np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _profiles(size: int):
    """Per text: set size, class, anchors (the least n-gram of each quarter of the hash range) and
    bucket parities. Rows without a set size hold n-grams that several sets of the task share."""
    edges = np.arange(ANCHORS, dtype=np.uint64) << np.uint64(62)
    empty = np.empty(0, np.uint64)
    names = ["doc_id", "n_shingles", "node", "anchors", "parity", "gram", "times"]

    def shared(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, times = np.unique(np.concatenate([empty, *held]), return_counts=True)
        grams, times = grams[times > 1], times[times > 1]
        none = [pa.nulls(len(grams), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*none, pa.array(grams.view(np.int64)), pa.array(times, pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = [], set()
        for batch in batches:
            for at, words in word_slices(batch.column("text")):
                sets = list(_sets(words, size))
                classes = [_class(s) for s in sets]
                for c, s in zip(classes, sets):
                    if c not in seen:
                        seen.add(c)
                        held.append(s)
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield shared(held)
                    held, seen = [], set()
                parity = [_parity(s, PARITY_BITS).view(np.uint64) for s in sets]
                anchors = [np.unique(s[np.minimum(np.searchsorted(s, edges), len(s) - 1)]) if len(s) else empty for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()),
                    _signed(anchors), _signed(parity), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.int64())], names=names)
        yield shared(held)
    return run


def _frequent(shared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of `shared(gram, times)`, sorted, and how frequent each one is.

    Frequencies are levels of an eighth of a doubling. Their histogram gives the lowest level that
    keeps the table within its bound, so that the driver receives no more rows than it keeps.
    """
    level = F.floor(F.log2("times") * 8).cast("smallint").alias("level")
    levelled = stored(shared.groupBy("gram").agg(F.sum("times").alias("times")).select("gram", level), "shingle-frequent")
    lowest, held = None, 0
    for r in levelled.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += r["count"]
        if held > MAX_FREQUENT:
            break
        lowest = r["level"]
    if lowest is None:
        return np.empty(0, np.uint64), np.empty(0, np.int16)
    found = levelled.filter(F.col("level") >= lowest).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["level"].to_numpy()[order]


def _prefixes(size: int, percent: int, frequent: np.ndarray, ranks: np.ndarray):
    """Per text, the n-grams that any linked text must share one of, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in word_slices(batch.column("text")):
                nodes, firsts = [], []
                for s in _sets(words, size):
                    if not len(s):
                        continue
                    length = len(s) + (-percent * len(s) // 100) + 1
                    if len(frequent):
                        found = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                        rank = np.where(frequent[found] == s, ranks[found], 0)
                        if rank.any():
                            s_first = s[np.lexsort((s, rank))[:length]]
                        else:
                            s_first = s[:length]
                    else:
                        s_first = s[:length]
                    nodes.append(_class(s))
                    firsts.append(s_first)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), _signed(firsts)], names=["node", "grams"])
    return run


def _chosen_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """Whole sets of the classes `chosen(node, least_id)`, without shuffling any text.

    The low bits of the chosen ids make up a bitmap of bounded size, so that tasks pass over most
    other texts; the join at the end leaves exactly the chosen classes.
    """
    bit = F.pmod("least_id", F.lit(ID_BITS))
    parts = chosen.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect()
    bitmap = np.zeros(ID_BITS, bool)
    for r in parts:
        bitmap[r["part"] << 15 : (r["part"] + 1) << 15] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little").astype(bool)
    packed = np.packbits(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            for _, words in word_slices(batch.column("text").take(np.flatnonzero(wanted[ids % ID_BITS]))):
                sets = list(_sets(words, size))
                yield pa.RecordBatch.from_arrays([
                    pa.array([_class(s) for s in sets], pa.int64()),
                    pa.array([_parity(s, WIDE_BITS).tobytes() for s in sets], pa.binary()), _signed(sets)], names=["node", "wide", "members"])

    return docs.mapInArrow(run, "node long, wide binary, members array<long>").join(chosen, "node", "left_semi").dropDuplicates(["node"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the buckets in which the two wide parities of each row differ."""
    for batch in batches:
        differing = [int(np.bitwise_count(np.frombuffer(x.as_buffer(), np.uint64) ^ np.frombuffer(y.as_buffer(), np.uint64)).sum())
                     for x, y in zip(batch.column("wide_a"), batch.column("wide_b"))]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("n_a"), batch.column("n_b"), pa.array(differing, pa.int64())],
                                         names=["a", "b", "n_a", "n_b", "differing"])


def _room(percent: int, differing: Column) -> Column:
    """Sizes and parities leave room for a link: |x xor y| <= n_a + n_b - 2 * least overlap."""
    total = F.col("n_a") + F.col("n_b")
    least = F.ceil(total * percent / F.lit(100.0 + percent) - F.lit(1e-6))
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (differing <= total - 2 * least)


def _differing() -> Column:
    """In how many buckets the parities of both sides of a pair differ."""
    return sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))


def _apart() -> Column:
    return (_differing() / (F.col("n_a") + F.col("n_b"))).alias("apart")


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs(a, b)` whose sizes and parities allow a link, and how far `apart` they look."""
    side = lambda x: classes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    kept = pairs.join(side("a"), "a").join(side("b"), "b").filter(_room(percent, _differing()))
    return stored(kept.select("a", "b", "n_a", "n_b", _apart()), "shingle-pairs")


def _across(incidence: DataFrame, classes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of different hubs that share a column of `incidence(node, gram)` and may link, as `_possible` gives them.

    Texts with a passage in common share a column for each of its n-grams. Columns that hold the same
    classes give the same pairs, so one of them is multiplied. Sizes and parities are compared within
    the join, which makes no row for a pair that they rule out.
    """
    hubs = classes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("hub"))
    held = stored(incidence.select("node", "gram").join(hubs, "node"), "shingle-incidence-hubs")
    columns = held.groupBy("gram").agg(F.min("hub").alias("low"), F.max("hub").alias("high"), F.count("*").alias("texts"),
                                       F.bit_xor(F.xxhash64("node")).alias("held_by")).filter("low < high")
    distinct = columns.groupBy("low", "high", "texts", "held_by").agg(F.min("gram").alias("gram")).select("gram")
    facts = classes.select("node", F.col("n_shingles").alias("n"), "parity")
    held = stored(held.join(distinct, "gram", "left_semi").join(facts, "node"), "shingle-columns")
    side = lambda x: held.select("gram", *(F.col(c).alias(f"{c}_{x}") for c in held.columns if c != "gram"))
    joined = side("a").join(side("b"), "gram").filter((F.col("hub_a") < F.col("hub_b")) & _room(percent, _differing()))
    return stored(joined.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "n_a", "n_b", _apart()).distinct(), "shingle-pairs")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the possible `pairs` that link, by their whole sets."""
    chosen = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "least_id"), "node")
    sets = stored(_chosen_sets(docs, stored(chosen, "shingle-chosen"), size), "shingle-sets")
    side = lambda x, column: sets.select(F.col("node").alias(x), F.col(column).alias(f"{column}_{x}"))
    compared = (pairs.select("a", "b", "n_a", "n_b").join(side("a", "wide"), "a").join(side("b", "wide"), "b")
                .mapInArrow(_differences, "a long, b long, n_a long, n_b long, differing long"))
    close = stored(compared.filter(_room(percent, F.col("differing"))).drop("differing"), "shingle-close")
    needed = lambda x: side(x, "members").join(close.select(x), x, "left_semi")
    # Counted pair by pair in the JVM: a batch of whole sets could outgrow a Python worker.
    counted = close.join(needed("a"), "a").join(needed("b"), "b").withColumn("shared", F.size(F.array_intersect("members_a", "members_b")))
    return stored(counted.filter(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b"), "shingle-links")


def _between(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Those of `pairs` that lie in different groups, with the groups."""
    side = lambda x: roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}"))
    grouped = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    return (grouped.withColumn("root_a", F.coalesce("root_a", "a")).withColumn("root_b", F.coalesce("root_b", "b"))
            .filter("root_a <> root_b"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each group the pair that leads out of it and looks least apart."""
    pair = F.struct("apart", "a", "b", "n_a", "n_b")
    return (pairs.select(F.explode(F.array("root_a", "root_b")).alias("root"), pair.alias("pair"))
            .groupBy("root").agg(F.min("pair").alias("pair")).select("pair.*").distinct())


def ngram_components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group `docs(doc_id long, text string)` by n-gram Jaccard links.

    Returns one row per input row: doc_id, n_shingles (size of its set of `size`-word shingles, A-Z
    lower-cased) and component_id, the smallest doc_id reachable over links of at least `percent`
    per cent (50 to 100). A text of fewer words is one shingle. Texts that are null or hold no word
    have no shingle and are their own group. Rows repeated under one doc_id are repeated in the
    result. A row whose doc_id is null joins a group only through an equal set, and gets that group's
    id, or else null. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = stored(docs.mapInArrow(_profiles(size), "doc_id long, n_shingles long, node long, anchors array<long>, parity array<long>, gram long, times long"), "shingle-profiles")
    profiles = measured.filter("n_shingles IS NOT NULL")

    grams, ranks = _frequent(measured.filter("n_shingles IS NULL"))

    classes = stored(profiles.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("anchors").alias("anchors"), F.first("parity").alias("parity")), "shingle-classes")
    # Texts that only rows without an id hold are compared with no other.
    prefixes = stored(docs.filter("doc_id IS NOT NULL").mapInArrow(_prefixes(size, percent, grams, ranks), "node long, grams array<long>").dropDuplicates(["node"]), "shingle-prefixes")
    columns = prefixes.select("node", F.explode("grams").alias("gram"))
    shared = columns.groupBy("gram").agg(F.count("*").alias("texts")).filter("texts > 1")
    incidence = stored(columns.join(shared, "gram"), "shingle-incidence")

    # Hubs: each class is compared with the most central class that has the same anchor. Changed words
    # make n-grams of their own, so the text that others were made from has the most shared ones.
    common = incidence.groupBy("node").agg(F.sum(F.log2("texts")).alias("common"))
    anchored = classes.join(common, "node").select("node", (F.col("common") / F.col("n_shingles")).alias("central"), F.explode("anchors").alias("anchor"))
    heads = (anchored.groupBy("anchor").agg(F.min(F.struct(-F.col("central"), "node")).alias("first"), F.count("*").alias("n")).filter("n > 1")
             .select("anchor", F.col("first.node").alias("head")))
    to_heads = anchored.join(heads, "anchor").filter("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(_possible(to_heads, classes, percent), classes, docs, size, percent)
    roots = components(links)

    # Whole sets are large, so hubs are first merged over their nearest pairs; a pair that then lies
    # inside one group needs no count.
    pairs = _across(incidence, classes, roots, percent)
    for _ in range(MERGES):
        links = links.unionByName(_linked(_nearest(_between(pairs, roots)), classes, docs, size, percent))
        roots = components(links)
    links = links.unionByName(_linked(_between(pairs, roots), classes, docs, size, percent))

    roots = components(links)
    grouped = classes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least_id")
    ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(ids, "root").select("node", "component_id")
    return (profiles.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_ngram_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups of all documents: 3-word shingles, Jaccard similarity of 0.9 or more."""
    return ngram_components(table(spark, base, "documents"))
