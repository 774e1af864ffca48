"""Chat messages: one row per message id, routing labels, cleaned questions, converted class
schedules, operator commands, prompt-style local times and pseudonymous user keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkstream.functions import text as T
from parkstream.functions.timefmt import format_local_time


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message_id once, from its lowest seq (redeliveries dropped). A partial/final
    aggregate, so redelivery bursts of one id never gather raw rows in one task."""
    cols = [c for c in messages.columns if c != "message_id"]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return messages.groupBy("message_id").agg(first.alias("__m")).select(
        "message_id", *[F.col(f"__m.{c}").alias(c) for c in cols])


def with_routes(messages: DataFrame) -> DataFrame:
    return messages.withColumn("routes", T.routes(F.col("user_id"), F.col("content"), F.col("mentions_bot"),
                                                  F.col("category_id"), F.col("channel")))


def message_routing(messages: DataFrame) -> DataFrame:
    """Handling labels of every message id."""
    return with_routes(unique_messages(messages)).select("message_id", "seq", "routes")


def routed(messages: DataFrame, label: str) -> DataFrame:
    """Unique messages whose routes contain ``label``."""
    return with_routes(unique_messages(messages)).filter(F.array_contains("routes", label))


def rejected_questions(messages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Messages that ``verdicts(message_id, allowed)`` turns down."""
    asked = unique_messages(messages.select("message_id", "seq", "username", "ts"))
    return asked.join(verdicts.filter(~F.col("allowed")), "message_id", "left_semi").select("message_id", "username", "ts", "seq")


def clean_questions(messages: DataFrame) -> DataFrame:
    """Question text of every routed question: bot mention and markup removed."""
    return routed(messages, "question").select("message_id", T.clean_question(F.col("content")).alias("question"))


def schedule_conversion(messages: DataFrame) -> DataFrame:
    """Pasted class schedules folded into 'course: times, location' lines."""
    return routed(messages, "schedule").select("message_id", T.fold_schedule(F.col("content")).alias("converted"))


def decode_system_commands(messages: DataFrame) -> DataFrame:
    """Operator commands as a report name and key=value parameters."""
    cmd = T.system_command(F.col("content"))
    return routed(messages, "system").select("message_id", cmd["endpoint"].alias("endpoint"),
                                             cmd["params"].alias("params"), cmd["valid"].alias("valid"))


def format_local_times(messages: DataFrame) -> DataFrame:
    """Each message time as 'Tuesday, April 25 2023 13:50:26'."""
    return unique_messages(messages.select("message_id", "seq", "ts")).select("message_id", "ts", format_local_time(F.col("ts")).alias("local_text"))


def hash_username(name) -> F.Column:
    """Unsalted SHA-256 of the UTF-8 username as lower-case hex: the pseudonymous key."""
    return F.sha2(name, 256)


def hash_usernames(*username_columns: DataFrame) -> DataFrame:
    """Pseudonymous key of every distinct username in the given one-column frames."""
    names = None
    for df in username_columns:
        part = df.select(F.col(df.columns[0]).alias("username")).filter(F.col("username").isNotNull())
        names = part if names is None else names.unionByName(part)
    return names.distinct().select("username", hash_username(F.col("username")).alias("username_hashed"))
