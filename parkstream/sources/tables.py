"""Declared-schema scans of the stored tables.

A table lives at ``{base}/{name}.parquet`` (a file or a folder of files). Extra locations,
such as folders that ingest jobs appended to, are unioned in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.schemas import TABLES
from parkstream.series import Series


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, extra_paths: list[str] | None = None) -> DataFrame:
    """Read one stored table with its declared schema."""
    paths = [table_path(base, name)] + list(extra_paths or [])
    return spark.read.schema(TABLES[name]).parquet(*paths)


def scan_series(spark: SparkSession, base: str, s: Series, extra_paths: list[str] | None = None) -> DataFrame:
    """Read a stored series with its key right-trimmed (older rows carry trailing spaces)."""
    df = read_table(spark, base, s.table, extra_paths)
    return df.withColumn(s.key, F.rtrim(F.col(s.key)))


def read_jdbc_series(spark: SparkSession, url: str, s: Series, properties: dict, lower_id: int, upper_id: int,
                     partitions: int) -> DataFrame:
    """A stored series read from a live database in ``partitions`` parallel range queries on
    its arrival id, with its key right-trimmed."""
    df = spark.read.jdbc(url, s.table, column=s.id, lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return df.withColumn(s.key, F.rtrim(F.col(s.key)))
