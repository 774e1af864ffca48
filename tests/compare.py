"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ["garage_readings", "raw_pages", "shuttle_polls", "shuttle_events", "messages",
                  "completions", "profile_writes", "places", "facilities", "campus_sites"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, structs_as_dicts: bool = False):
    """A comparable form of a value. Spark returns structs as Rows and maps as dicts; DuckDB
    returns structs as dicts in field order (``structs_as_dicts``)."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, structs_as_dicts) for x in v)
    if isinstance(v, dict):
        if structs_as_dicts:
            return tuple(norm(x, structs_as_dicts) for x in v.values())
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(base: str, sql: str) -> list:
    return sorted((tuple(norm(x, True) for x in r) for r in duck(base).execute(sql).fetchall()), key=repr)


def assert_same(df, base: str, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(base, sql)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
