"""Length buckets with the least padding, and batches of a token budget inside them."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table
from parkstream.llm.token_counts import vocabulary_path, with_token_counts
from parkstream.operators.sequential import Scan, keyed_scan

BUCKETS = 16
BATCH_TOKENS = 65536
PAD_TO = 8


def grid_length(length: Column, pad_to: int = PAD_TO) -> Column:
    """Round a length up to a multiple of `pad_to`, and beyond 512 such steps to 1/512 of its octave,
    so that a histogram of any lengths has a bounded number of rows."""
    octave = F.pow(F.lit(2.0), F.greatest(F.lit(0.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")) + 1e-9) - 9))
    step = F.greatest(F.lit(pad_to), octave.cast("long"))
    return (F.ceil(F.greatest(length, F.lit(1)) / step) * step).cast("long")


def bucket_bounds(histogram: list[tuple[int, int]], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most `buckets` length ranges that minimise the padded total.

    `histogram` lists (length, rows) by rising length. With N rows up to each length, a range that
    ends at length L costs L per row. The best earlier end for L is the lowest of the lines
    `cost_i - L N_i`, whose slopes fall as lengths rise, so each layer takes one pass.
    """
    lengths = [length for length, _ in histogram]
    rows = [0]
    for _, count in histogram:
        rows.append(rows[-1] + count)
    n = len(lengths)
    best = [0] + [float("inf")] * n
    choices: list[list[int]] = []
    for _ in range(min(buckets, n)):
        layer, choice, hull, first = [float("inf")] * (n + 1), [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            i = j - 1
            if best[i] < float("inf"):
                while len(hull) - first >= 2:
                    a, b = hull[-2], hull[-1]
                    # b is never lowest if line i undercuts a before b does.
                    if (best[i] - best[a]) * (rows[b] - rows[a]) <= (best[b] - best[a]) * (rows[i] - rows[a]):
                        hull.pop()
                    else:
                        break
                hull.append(i)
            at = lambda i: best[i] + lengths[j - 1] * (rows[j] - rows[i])
            while len(hull) - first >= 2 and at(hull[first + 1]) <= at(hull[first]):
                first += 1
            if len(hull) > first:
                layer[j], choice[j] = at(hull[first]), hull[first]
        best = layer
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j:
            bounds.append(lengths[j - 1])
            j = choice[j]
    return bounds[::-1]


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 29) -> DataFrame:
    """Deal `docs(doc_id, length)` out to padded batches.

    Returns the rows with bucket (from 0), padded_length (what each row of the bucket is padded to),
    batch (from 0 inside its bucket) and slot (place in the batch). A batch holds
    `batch_tokens // padded_length` rows, or one where a single row is longer; all but the last
    batch of a bucket are full. Rows are placed in a seeded order. Lengths that are null or under 1
    are padded from 1. Columns of `docs` with the names of new ones are replaced. The driver gets the histogram of rounded lengths, whose size is bounded.
    """
    docs = docs.drop("bucket", "padded_length", "batch", "slot").withColumn("length", F.coalesce("length", F.lit(0)).cast("long")).withColumn("__rounded", grid_length(F.col("length")))
    histogram = [(r["__rounded"], r["count"]) for r in docs.groupBy("__rounded").count().orderBy("__rounded").collect()]
    bounds = bucket_bounds(histogram, buckets)
    ends = docs.sparkSession.createDataFrame([(length, k, bounds[k]) for length, _ in histogram for k in [bisect_left(bounds, length)]], "__rounded long, bucket int, padded_length long")
    placed = docs.join(ends, "__rounded").withColumn("__place", F.xxhash64(F.lit(seed), "doc_id"))
    order = ["__place", "doc_id", "length"]
    numbered = keyed_scan(placed, ["bucket"], order, F.shiftright("__place", 52), [Scan("__before", "sum", F.lit(1).cast("long"))])
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length"))).cast("long")
    return (numbered.withColumn("batch", F.floor(F.col("__before") / rows).cast("long")).withColumn("slot", (F.col("__before") % rows).cast("int"))
            .drop("__rounded", "__place", "__before"))


def pack_texts(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Pack `docs(doc_id, text)` by the number of tokens in each whole text, encoded with the rank file
    `vocabulary` (by default the one in TOKENIZER_DIR). Null and empty texts have length 0."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sized = with_token_counts(texts, vocabulary or vocabulary_path())
    return pack(stored(sized, "document-lengths"), buckets, batch_tokens)


def document_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every document's bucket and batch."""
    return pack_texts(table(spark, base, "documents"))
