"""Declared schemas of the stored and landed tables. Every scan uses one, so no job infers
types from data."""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

GARAGE_READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("fullness", T.IntegerType()),
    T.StructField("time", _NTZ),
])

RAW_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", _NTZ),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SHUTTLE_POLLS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stop_url", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("time_to_departure", T.IntegerType()),
    T.StructField("updated_at", _NTZ),
])

SHUTTLE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("time_to_departure", T.IntegerType()),
    T.StructField("updated_at", _NTZ),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("rounded_time_to_departure", T.IntegerType()),
])

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", _NTZ),
    T.StructField("message_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("mentions_bot", T.BooleanType()),
    T.StructField("content", T.StringType()),
])

PROMPT = T.ArrayType(T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
]))

COMPLETIONS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("prompt", PROMPT),
    T.StructField("response", T.StringType()),
    T.StructField("flagged", T.BooleanType()),
])

PROFILE_WRITES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("written_at", _NTZ),
    T.StructField("op", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("username_hashed", T.StringType()),
    T.StructField("username", T.BinaryType()),
    T.StructField("schedule", T.BinaryType()),
    T.StructField("dateadded", _NTZ),
    T.StructField("strikes", T.IntegerType()),
])

PLACES = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("cell", T.StringType()),
    T.StructField("quadrant", T.StringType()),
])

FACILITIES = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("garage_name", T.StringType()),
    T.StructField("cell", T.StringType()),
    T.StructField("quadrant", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("on_campus", T.BooleanType()),
])

CAMPUS_SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("campus", T.StringType()),
])

TABLES = {
    "garage_readings": GARAGE_READINGS,
    "raw_pages": RAW_PAGES,
    "shuttle_polls": SHUTTLE_POLLS,
    "shuttle_events": SHUTTLE_EVENTS,
    "messages": MESSAGES,
    "completions": COMPLETIONS,
    "profile_writes": PROFILE_WRITES,
    "places": PLACES,
    "facilities": FACILITIES,
    "campus_sites": CAMPUS_SITES,
}
