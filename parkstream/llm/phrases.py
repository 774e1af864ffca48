"""Phrases whose words occur together more often than apart.

Counting goes level by level. At each level a text is a sequence of symbols: first its words, then
its frequent pairs of words, then pairs of those, which overlap and so stand for three words. What is
counted is always a pair of neighbouring symbols. Symbols are ranked by frequency; the matrix of pairs
of ranked symbols is cut into tiles. A tile that a task fills well is counted by direct address, one
counter per cell. Thinly filled tiles, and pairs with a symbol beyond the ranks, are counted as sorted
coordinates. Ranks only decide how a pair is counted, never whether.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table
from parkstream.llm.wordspans import Words, mix, word_slices

# Symbols with a rank, and the edge of a tile.
RANKED = 1 << 12
TILE = 1 << 10
# A tile is counted by direct address if it gets at least one pair for so many cells.
CELLS_PER_PAIR = 8
# Pairs that a task holds before it counts them.
PAIRS_AT_ONCE = 1 << 22
# Bounds of the bitmap that tells tasks which symbols may be frequent. A full bitmap lets rare
# symbols through to the exact counts; it loses none.
LEAST_BITS, MOST_BITS = 20, 28
RANK_PARTS = 64

_WORD_GAP = np.zeros(256, bool)
_PIECE_GAP = np.zeros(256, bool)
_PIECE_GAP[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD_GAP[list(b" \t")] = True
_WORD_GAP |= _PIECE_GAP


def joined(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """The symbol that stands for a pair of neighbouring symbols."""
    return mix(heads * np.uint64(0x9E3779B97F4A7C15) + mix(tails + np.uint64(0x632BE59BD9B4E019)))


def count_pairs(heads: np.ndarray, tails: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(head, tail, count) of every distinct pair; `ranked` lists the most frequent symbols in order."""
    order = np.argsort(ranked)

    def rank(symbols: np.ndarray) -> np.ndarray:
        if not len(ranked):
            return np.full(len(symbols), RANKED)
        at = order[np.minimum(np.searchsorted(ranked, symbols, sorter=order), len(ranked) - 1)]
        return np.where(ranked[at] == symbols, at, RANKED)

    row, column = rank(heads), rank(tails)
    side = RANKED // TILE
    tile = np.where((row < RANKED) & (column < RANKED), row // TILE * side + column // TILE, side * side).astype(np.uint8)
    by_tile = np.argsort(tile, kind="stable")
    bounds = np.searchsorted(tile[by_tile], np.arange(side * side + 1))
    out = []
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a == b:
            continue
        cells = row[by_tile[a:b]] % TILE * TILE + column[by_tile[a:b]] % TILE
        if (b - a) * CELLS_PER_PAIR >= TILE * TILE:
            counts = np.bincount(cells, minlength=TILE * TILE)
            cells = np.flatnonzero(counts)
            counts = counts[cells]
        else:
            cells, counts = np.unique(cells, return_counts=True)
        out.append((ranked[k // side * TILE + cells // TILE], ranked[k % side * TILE + cells % TILE], counts))
    rest = by_tile[bounds[-1]:]
    _, first, counts = np.unique(joined(heads[rest], tails[rest]), return_index=True, return_counts=True)
    out.append((heads[rest][first], tails[rest][first], counts))
    return tuple(np.concatenate(x) for x in zip(*out))


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A number per text that keeps equal words of different languages apart."""
    coded = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()], np.uint64)
    return seeds[coded.indices.to_numpy()]


def _word_symbols(words: Words, seeds: np.ndarray) -> np.ndarray:
    return mix(words.hashes(lower=True) + seeds[words.text_of_word])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, seeds = batch.column("lang"), _language_seeds(batch.column("lang"))
        for at, words in word_slices(batch.column("text"), gap=_WORD_GAP):
            symbols, first, counts = np.unique(_word_symbols(words, seeds[at : at + words.n_texts]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(symbols.view(np.int64)), langs.take(pa.array(at + words.text_of_word[first], pa.int64())),
                pa.array([words.data[a:b].tobytes().lower().decode() for a, b in zip(words.starts[first], words.ends[first])], pa.string()),
                pa.array(counts, pa.int64())], names=["symbol", "lang", "phrase", "n"])


def _count_level(frequent: list[Callable[[np.ndarray], np.ndarray]], ranked: np.ndarray):
    """Count neighbouring symbols of the level that follows `frequent`, which tells for each level so
    far which symbols may be frequent."""
    def counted(heads: list[np.ndarray], tails: list[np.ndarray]) -> pa.RecordBatch:
        head, tail, n = count_pairs(np.concatenate(heads), np.concatenate(tails), ranked)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (joined(head, tail), head, tail, n)], names=["symbol", "head", "tail", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, tails, held = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], 0
        for batch in batches:
            seeds = _language_seeds(batch.column("lang"))
            for at, words in word_slices(batch.column("text"), gap=_WORD_GAP):
                if len(words.starts) < 2:
                    continue
                breaks = np.cumsum(_PIECE_GAP[words.data])[words.starts]
                text = words.text_of_word
                together = (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1])
                symbols = _word_symbols(words, seeds[at : at + words.n_texts])
                usable = frequent[0](symbols)
                for known in frequent[1:]:
                    usable = usable[:-1] & usable[1:] & together[: len(usable) - 1]
                    symbols = joined(symbols[:-1], symbols[1:])
                    usable &= known(symbols)
                pairs = np.flatnonzero(usable[:-1] & usable[1:] & together[: len(usable) - 1])
                heads.append(symbols[pairs])
                tails.append(symbols[pairs + 1])
                held += len(pairs)
                if held > PAIRS_AT_ONCE:
                    yield counted(heads, tails)
                    heads, tails, held = heads[:1], tails[:1], 0
        yield counted(heads, tails)
    return run


def _may_be_frequent(level: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that every symbol of `level` passes, and others seldom, from a bitmap of bounded size."""
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * level.count()).bit_length()))
    bit = F.col("symbol").bitwiseAND(F.lit((1 << bits) - 1))
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for r in level.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect():
        bitmap[r["part"] << 12 : (r["part"] + 1) << 12] = np.frombuffer(r["bits"], np.uint8)

    def test(symbols: np.ndarray) -> np.ndarray:
        at = symbols & np.uint64((1 << bits) - 1)
        return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return test


def _most_frequent(level: DataFrame) -> np.ndarray:
    top = level.orderBy(F.desc("n"), "symbol").limit(RANKED).select("symbol").collect()
    return np.array([r["symbol"] for r in top], np.int64).view(np.uint64)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The strongest phrases of 2 to `longest` words in each language of `docs(lang, text)`.

    Texts are lower-cased (A-Z) and cut at `[.,;:!?\\x0A-\\x0D]`; words are runs of `[^\\x20\\x09]+` between
    cuts. A phrase needs `least` occurrences, a. Cut in two after any word, its parts occur l and r
    times, and the cut scores floor(1000000 * a * a / (l * r)), exactly; the cut that scores lowest
    counts (then the earliest). A phrase is left out if a longer one that contains it occurs at least
    `covered` per cent as often. Returns the `top` phrases per language by score, a, then phrase: lang,
    rank, phrase, a, l, r, n (all words of the language) and score.

    A null lang counts as `und`; null and empty texts hold no word; repeated rows count repeatedly. A
    language without a phrase has no row. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = stored(docs.mapInArrow(_count_words, "symbol long, lang string, phrase string, n long")
                   .groupBy("symbol", "lang", "phrase").agg(F.sum("n").alias("n")), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    level = stored(words.filter(F.col("n") >= least).select(
        "symbol", "lang", "phrase", F.col("phrase").alias("last"), "n", F.array("n").alias("firsts"), F.array("n").alias("lasts")), "phrases-1")
    frequent, levels = [], []
    for size in range(2, longest + 1):
        frequent.append(_may_be_frequent(level))
        pairs = stored(docs.mapInArrow(_count_level(frequent, _most_frequent(level)), "symbol long, head long, tail long, n long")
                       .groupBy("symbol", "head", "tail").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), f"phrase-pairs-{size}")
        # `firsts` and `lasts` hold how often the first and the last 1, 2, ... words of a phrase occur.
        head = level.select(F.col("symbol").alias("head"), "lang", F.col("phrase").alias("start"), "firsts")
        tail = level.select(F.col("symbol").alias("tail"), "last", "lasts")
        level = stored(pairs.join(head, "head").join(tail, "tail").select(
            "symbol", "head", "tail", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n",
            F.concat("firsts", F.array("n")).alias("firsts"), F.concat("lasts", F.array("n")).alias("lasts")), f"phrases-{size}")
        levels.append(level)

    chosen = None
    for size, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), start=2):
        if longer is not None:
            inside = longer.select(F.explode(F.array("head", "tail")).alias("symbol"), "n").groupBy("symbol").agg(F.max("n").alias("within"))
            level = level.join(inside, "symbol", "left").filter(F.col("within").isNull() | (F.col("within") * 100 < F.col("n") * covered))
        cut = F.expr(f"""
            array_min(transform(sequence(1, {size - 1}), k -> named_struct(
                'score', cast(1000000 as decimal(7, 0)) * cast(n as decimal(15, 0)) * cast(n as decimal(15, 0))
                         div (cast(firsts[k - 1] as decimal(15, 0)) * cast(lasts[{size - 1} - k] as decimal(15, 0))),
                'k', k, 'l', firsts[k - 1], 'r', lasts[{size - 1} - k])))""")
        scored = level.withColumn("cut", cut).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score", "symbol")
        chosen = scored if chosen is None else chosen.unionByName(scored)
    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod("symbol", F.lit(RANK_PARTS))
    best = (chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(table(spark, base, "documents"))
