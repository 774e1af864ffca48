"""Figures that replies state for garages, compared with the figures that were served."""

from __future__ import annotations

import re
from bisect import bisect_right

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkstream.operators.questions import part_answers, request_parts

# One to nine digits before a percent sign, not the end of a longer number.
FIGURE = re.compile(r"(?<![0-9.])([0-9]{1,9})%")
# Names that one automaton holds; longer lists are searched in several passes.
NAMES_AT_ONCE = 100_000


def _last_names(names: list[str]):
    """For every figure, the name that ends last before it (the longest, if several end there)."""
    def find(batches):
        automaton = ahocorasick.Automaton()
        for name in names:
            automaton.add_word(name, name)
        automaton.make_automaton()
        for pdf in batches:
            rows = []
            for message_id, reply, text in zip(pdf["message_id"], pdf["reply"], pdf["response"]):
                figures = [(m.start(), int(m[1])) for m in FIGURE.finditer(text or "")]
                ends = sorted((end + 1, len(name), name) for end, name in automaton.iter(text)) if figures else []
                for at, quoted in figures:
                    before = bisect_right(ends, at, key=lambda e: e[0])
                    if before:
                        rows.append((message_id, reply, at, quoted, *ends[before - 1]))
            yield pd.DataFrame(rows, columns=["message_id", "reply", "at", "quoted", "end", "length", "name"])
    return find


def stated_figures(replies: DataFrame, garages: DataFrame) -> DataFrame:
    """Distinct (message_id, garage_name, quoted) of all percentages in ``replies(message_id, response)``
    that follow a name of ``garages(garage_name)``."""
    names = garages.select("garage_name").filter("garage_name <> ''").distinct()
    passes = -(-names.count() // NAMES_AT_ONCE) or 1
    texts = replies.filter(F.contains("response", F.lit("%"))).select("message_id", F.xxhash64("response").alias("reply"), "response").distinct()
    found = None
    for i in range(passes):
        some = [r[0] for r in names.filter(F.pmod(F.xxhash64("garage_name"), F.lit(passes)) == i).collect()]
        part = texts.mapInPandas(_last_names(some), "message_id long, reply long, at int, quoted long, end int, length int, name string")
        found = part if found is None else found.unionByName(part)
    nearest = found.groupBy("message_id", "reply", "at", "quoted").agg(F.max(F.struct("end", "length", "name")).alias("n"))
    return nearest.select("message_id", F.col("n.name").alias("garage_name"), "quoted").distinct()


def answer_fact_check(figures: DataFrame, requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Each stated figure with the nearest one that was served for the same question and garage (the
    smaller of two equally near ones), and the difference; both are NULL when none was served.

    Figures meet the answers through the parts their question asked for, so whole reports are never
    listed per question."""
    parts = request_parts(requests)
    asked = parts.filter(F.col("status") == "ok").select(
        "message_id", "report", F.coalesce("day", F.lit("")).alias("day"), F.coalesce("time", F.lit("")).alias("time")).distinct()
    answers = part_answers(parts, readings).withColumnRenamed("name", "garage_name")
    served = figures.join(asked, "message_id").join(answers, ["report", "day", "time", "garage_name"])
    key = ["message_id", "garage_name", "quoted"]
    nearest = served.groupBy(*key).agg(F.min(F.struct(F.abs(F.col("quoted") - F.col("value")), "value")).alias("best"))
    return figures.join(nearest, key, "left").select(
        *key, F.col("best.value").alias("served"), (F.col("quoted") - F.col("best.value")).alias("difference"))
