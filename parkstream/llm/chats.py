"""Collapse logged snapshots of growing conversations, then render what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.llm.tables import stored, table
from parkstream.operators.sequential import Scan, keyed_scan

TURNS_PER_BLOCK = 4096


def maximal_chats(turns: DataFrame) -> DataFrame:
    """Keep the conversations of `turns(conv_id, turn, role, text)` that no longer one starts with.

    Chat logs often store a conversation again after every turn. Each turn gets a hash of everything up to it;
    a conversation whose last hash also occurs inside a longer one is dropped, and of equal
    conversations the one with the least conv_id stays. Returns one row per turn of what is kept: conv_id,
    position (from 0), role and rendered (`<|role|>`, the text and `<|end|>` on lines of their own), so that
    a conversation of any length stays spread over tasks. Turns are ordered by turn, role and text, nulls
    first; rows that repeat all four are taken once. Null roles are rendered as `unknown`, null texts as
    empty. Turns without a conv_id belong to no conversation and are left out.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rows = rows.filter("conv_id IS NOT NULL").distinct().withColumn("sorted_turn", F.coalesce("turn", F.lit(-(1 << 62))))
    order, block = ["sorted_turn", "role", "text"], F.floor(F.col("sorted_turn") / TURNS_PER_BLOCK)
    placed = keyed_scan(rows, ["conv_id"], order, block, [Scan("position", "sum", F.lit(1).cast("long"))])
    said = lambda seed: F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text").cast("decimal(20,0)")
    hashed = stored(keyed_scan(placed, ["conv_id"], ["position"], F.floor(F.col("position") / TURNS_PER_BLOCK),
                               [Scan("one", "sum", said(1), inclusive=True), Scan("two", "sum", said(2), inclusive=True)])
                    .select("conv_id", "position", "role", "text", F.xxhash64("position", "one", "two").alias("so_far")), "chat-prefixes")
    last = hashed.groupBy("conv_id").agg(F.max("position").alias("end"), F.max_by("so_far", "position").alias("so_far"))
    inner = hashed.join(last.select("conv_id", "end"), "conv_id").filter("position < end").select("so_far").distinct()
    # Equal conversations are one before they are compared, however many there are.
    kept = last.groupBy("so_far").agg(F.min("conv_id").alias("conv_id")).join(inner, "so_far", "left_anti").select("conv_id")
    rendered = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    return hashed.join(kept, "conv_id").select("conv_id", "position", "role", rendered.alias("rendered"))


def rendered_chats(spark: SparkSession, base: str) -> DataFrame:
    """Every maximal conversation, rendered turn by turn."""
    return maximal_chats(table(spark, base, "conversations"))
