"""Structured Streaming forms of ingest and state maintenance.

Each stream gives the same rows as its batch twin however the input is cut into
micro-batches, provided micro-batches arrive in arrival (seq or id) order. Keyed state lives in
Spark's checkpointed state store, so a restart from the checkpoint neither loses nor repeats
rows; file sinks are exactly-once, and snapshot sinks overwrite one folder per batch id.
"""
