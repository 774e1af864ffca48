"""Landed status pages kept as files (one fetched body per file) rather than as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.operators.sequential import id_block, with_global_index


def scan_page_files(spark: SparkSession, path: str, glob: str = "*.html", status: int = 200) -> DataFrame:
    """Landed page files as ``raw_pages`` rows: page_id from the file path, seq in landing
    order (modification time, then path), url = file path, fetched_at = modification time,
    the given status, and html decoded as UTF-8 (NULL when the bytes are not valid UTF-8)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path)
    rows = files.select(
        F.xxhash64("path").alias("page_id"), F.col("path").alias("url"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(status).cast("int").alias("status"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("html"),
        F.unix_micros(F.col("modificationTime")).alias("__landed"))
    numbered = with_global_index(rows, ["__landed", "url"], id_block("__landed", 3_600_000_000), "seq")
    return numbered.select("page_id", "seq", "url", "fetched_at", "status", "html")
