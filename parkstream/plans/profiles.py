"""Profile jobs as functions of (spark, base). Each takes the root of a lasting store, in which it
publishes a new version of the snapshot, so a reader never sees a half-written one. Without a root
a fresh store is made.

The encryption key comes from the ``spark.parkstream.profile.key`` setting (64 hex
characters). Without it, local mode uses a fixed development key, which is only fit for test data.
A cluster then encrypts a fresh store under a random key that ends with the process, and refuses
to touch a lasting store.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.operators import messages as M
from parkstream.operators import profiles as PR
from parkstream.operators import questions as Q
from parkstream.schemas import PROFILES
from parkstream.session import checkpoint_root, new_work_dir
from parkstream.sources.sinks import latest_version, publish_version, read_version
from parkstream.sources.tables import read_table

KEY_SETTING = "spark.parkstream.profile.key"
# Development keys for test data only: 32 bytes each.
DEVELOPMENT_KEY = bytes(range(32))
DEVELOPMENT_NEXT_KEY = bytes(range(32, 64))
# Random keys for fresh stores on a cluster that has no key set. Only this process can read these stores.
PROCESS_KEY = secrets.token_bytes(32)
PROCESS_NEXT_KEY = secrets.token_bytes(32)
EXPIRY_AS_OF = "2025-12-22 00:00:00"


def _unset_key(spark: SparkSession, store: str | None, development: bytes, process: bytes, needed: str) -> bytes:
    """The key to use where none was given: never one that is public, or soon lost, for data that lasts on a cluster."""
    if spark.sparkContext.master.startswith("local"):
        return development
    if store:
        raise RuntimeError(f"{needed} must be set for a lasting store outside local mode")
    return process


def profile_key(spark: SparkSession, store: str | None = None) -> bytes:
    """The key of the session setting. Without one, the development key in local mode; on a cluster the random
    key of this process, unless a lasting ``store`` is named: that needs the setting."""
    value = spark.conf.get(KEY_SETTING, None)
    return bytes.fromhex(value) if value else _unset_key(spark, store, DEVELOPMENT_KEY, PROCESS_KEY, KEY_SETTING)


def _publish(spark: SparkSession, profiles: DataFrame, store: str, upto: int | None) -> DataFrame:
    """Replace the current snapshot of a store. Readers find the new version once it is complete, and
    keep the one they have opened. ``upto`` is the last write it holds."""
    version = (latest_version(spark, store) or 0) + 1
    spark.range(1).select(F.lit(upto).cast("long").alias("upto")).write.mode("overwrite").parquet(f"{store}/writes/v={version}")
    publish_version(profiles, store, version)
    return read_version(spark, store, version)


def _current(spark: SparkSession, store: str) -> tuple[DataFrame, int | None]:
    """(current snapshot, last write it holds) of a store."""
    version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame([], PROFILES), None
    return read_version(spark, store, version), spark.read.schema("upto long").parquet(f"{store}/writes/v={version}").first()[0]


def profile_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The encrypted profile snapshot after all writes. With a ``store``, only writes after those that
    its snapshot holds are applied; the new snapshot replaces it."""
    return _upserted(spark, base, store or new_work_dir(spark, "profiles"), profile_key(spark, store))


def _upserted(spark: SparkSession, base: str, store: str, key: bytes) -> DataFrame:
    snapshot, upto = _current(spark, store)
    writes = read_table(spark, base, "profile_writes")
    last = writes.agg(F.max("seq")).first()[0]
    if upto is not None:
        if last is None or last <= upto:
            return snapshot
        writes = writes.filter(F.col("seq") > upto)
    touched = writes.select(M.hash_username(F.col("username")).alias("username_hashed"))
    merged = PR.delete_profiles(snapshot, touched).unionByName(PR.profile_upsert(writes, key))
    return _publish(spark, merged, store, last)


def current_chat(spark: SparkSession, base: str, store: str) -> tuple[DataFrame, DataFrame]:
    """(messages, completions) as the last run of ``forget_users`` on ``store`` left them, else the base tables."""
    version = latest_version(spark, f"{store}/messages")
    if version is None:
        return read_table(spark, base, "messages"), read_table(spark, base, "completions")
    return read_version(spark, f"{store}/messages", version), read_version(spark, f"{store}/completions", version)


def forget_users(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Replace messages and completions by versions without those of users who deleted their profile, and
    return the log of what was removed.

    The version of the messages is published last and stands for all three tables, so a run that breaks off changes
    nothing and can be repeated. Older versions and the base tables still hold the removed rows until the owner of
    these folders deletes them."""
    store = store or new_work_dir(spark, "forgotten")
    following = (latest_version(spark, f"{store}/messages") or 0) + 1
    messages, completions, log = PR.split_forgotten(*current_chat(spark, base, store), PR.forgotten_users(read_table(spark, base, "profile_writes")))
    publish_version(log, f"{store}/log", following)
    publish_version(completions, f"{store}/completions", following)
    publish_version(messages, f"{store}/messages", following)
    return read_version(spark, f"{store}/log", following)


def profile_expiry(spark: SparkSession, base: str, as_of: str = EXPIRY_AS_OF, store: str | None = None) -> DataFrame:
    """The snapshot without profiles older than 125 days, which replaces the stored one."""
    key, store = profile_key(spark, store), store or new_work_dir(spark, "profiles")
    return _publish(spark, PR.profile_expiry(_upserted(spark, base, store, key), as_of), store, _current(spark, store)[1])


def profile_key_rotation(spark: SparkSession, base: str, new_key: bytes | None = None, store: str | None = None) -> DataFrame:
    """The snapshot re-encrypted under ``new_key``, which replaces the stored one; rows the old key
    cannot read are listed in a side folder. Later writes need the new key in the session setting.
    A lasting store on a cluster needs a ``new_key``."""
    key = profile_key(spark, store)
    new_key = new_key or _unset_key(spark, store, DEVELOPMENT_NEXT_KEY, PROCESS_NEXT_KEY, "new_key")
    store = store or new_work_dir(spark, "profiles")
    rotated, unreadable = PR.rotate_key(_upserted(spark, base, store, key), key, new_key)
    unreadable.write.mode("errorifexists").parquet(new_work_dir(spark, "profiles-unreadable"))
    return _publish(spark, rotated, store, _current(spark, store)[1])


def profile_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each question with the asker's schedule as it stood when the question arrived."""
    messages = read_table(spark, base, "messages").select("message_id", "seq", "username", "ts", "mentions_bot")
    questions = M.unique_messages(messages).filter(F.col("mentions_bot"))
    return PR.profile_lookup(questions, read_table(spark, base, "profile_writes"))


def rejected_questions(spark: SparkSession, base: str) -> DataFrame:
    return M.rejected_questions(read_table(spark, base, "messages"), Q.moderate_questions(read_table(spark, base, "completions")))


def _counted_strikes(spark: SparkSession, base: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(strike counts, profile snapshot that holds them). Rejected questions and their counts are
    written once to the checkpoint folder, since later steps read them several times."""
    key = profile_key(spark, store)
    checkpoint_root(spark)
    counts = PR.strike_counts(rejected_questions(spark, base).checkpoint(eager=True)).checkpoint(eager=True)
    store = store or new_work_dir(spark, "profiles")
    profiles = _upserted(spark, base, store, key)
    return counts, _publish(spark, PR.apply_strikes(profiles, counts, key), store, _current(spark, store)[1])


def strike_counting(spark: SparkSession, base: str) -> DataFrame:
    """Running strike count and refusal text of every rejected question; each user's new count is
    stored in the profile snapshot."""
    return _counted_strikes(spark, base)[0].drop("seq")


def store_strikes(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The profile snapshot with every user's latest strike count, which replaces the stored one."""
    return _counted_strikes(spark, base, store)[1]


STRIKE_COUNTING_SQL = """
WITH m AS (SELECT message_id, arg_min(username, seq) AS username, arg_min(ts, seq) AS ts, min(seq) AS seq
           FROM messages GROUP BY message_id),
v AS (SELECT message_id FROM completions WHERE stage = 'ok' GROUP BY message_id
      HAVING bool_or(NOT contains(response, '!!!!!!!!') AND NOT contains(response, '########') OR coalesce(flagged, false))),
r AS (SELECT m.* FROM m JOIN v USING (message_id)),
p AS (SELECT *, lag(ts) OVER (PARTITION BY username ORDER BY seq) AS pts FROM r),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts > pts + INTERVAL 180 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY username ORDER BY seq) AS run FROM p),
c AS (SELECT *, row_number() OVER (PARTITION BY username, run ORDER BY seq) AS strikes FROM s)
SELECT message_id, username, ts, CAST(strikes AS INTEGER) AS strikes,
       CASE WHEN strikes = 1 THEN 'You''re not allowed to ask that.'
            ELSE 'You''re not allowed to ask that. I''ve had to tell you ' || strikes || ' times.' END AS refusal
FROM c
"""
