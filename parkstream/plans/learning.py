"""Learned jobs: occupancy forecast for held-out weeks and the screening classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.operators import learning as L
from parkstream.operators import messages as M
from parkstream.operators import questions as Q
from parkstream.session import checkpoint_root
from parkstream.sources.tables import read_table

FORECAST_TRAIN_END = "2025-12-01 00:00:00"
FORECAST_LAST_SLOT = "2025-12-14 23:30:00"
CLASSIFIER_SPLIT = "2025-11-17 00:00:00"


def occupancy_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Half-hourly fullness per garage for the two weeks after the training history."""
    return L.occupancy_forecast(read_table(spark, base, "garage_readings"), FORECAST_TRAIN_END,
                                FORECAST_TRAIN_END, FORECAST_LAST_SLOT)


def screening_examples(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned questions with a screening decision: label 1 when the question was rejected."""
    msgs = read_table(spark, base, "messages")
    questions = M.routed(msgs, "question").select("message_id", "ts", M.T.clean_question(F.col("content")).alias("question"))
    verdicts = Q.moderate_questions(read_table(spark, base, "completions"))
    return questions.join(verdicts, "message_id", "inner").select(
        "message_id", "ts", "question", F.when(F.col("allowed"), 0.0).otherwise(1.0).alias("label"))


def moderation_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a question is rejected, from its text, for questions from the split
    date on, learned from earlier screening decisions."""
    checkpoint_root(spark)
    examples = screening_examples(spark, base).checkpoint()  # read by every fitting step
    return L.rejection_probabilities(examples, CLASSIFIER_SPLIT)
