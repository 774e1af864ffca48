"""Ad-hoc SQL over the stored tables for trusted callers, returned as one text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register the tables as temporary views and run Spark SQL over them. Named parameters
    (``:name``) are bound from ``args``; the statement itself is trusted."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args or None)


def run_sql_report(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """The result as the lines of one text report: ``line_no`` keeps the statement's row order
    and ``parking_info`` is the row's own ``parking_info`` column when it has one, else its
    values joined by ', ' with NULL printed as 'NULL'. ``concat_column`` joins the lines into
    one text when the result is reply-sized."""
    result = run_sql(spark, sql, views, args)
    if "parking_info" in result.columns:
        line = F.col("parking_info").cast("string")
    else:
        line = F.concat_ws(", ", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in result.columns])
    return result.select(F.monotonically_increasing_id().alias("line_no"), line.alias("parking_info"))
