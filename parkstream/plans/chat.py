"""Chat jobs: routing, cleaning, schedules, commands, screening, request serving, places,
prompts, the completion archive and the whole question-answering job, as functions of
(spark, base)."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkstream.operators import facts as FC
from parkstream.operators import messages as M
from parkstream.operators import places as PL
from parkstream.operators import profiles as PR
from parkstream.operators import questions as Q
from parkstream.functions.text import clean_question
from parkstream.operators.reports import render_text_table
from parkstream.plans.reports import GARAGE_AS_OF, garage_latest_report
from parkstream.schemas import PROMPT
from parkstream.session import checkpoint_root, new_work_dir
from parkstream.sources.tables import read_table

# Prompt templates of the final answering stage; '{question}', '{schedule}' and '{now}' are
# filled per question.
SYSTEM_TEMPLATE = ("You answer questions about campus parking using only the tables provided. "
                   "Fullness is a percentage; over 85 means the garage is crowded.")
USER_TEMPLATE = "Question: {question}\nMy class schedule: {schedule}\nCurrent local time: {now}"


# Prompts of the three calls before the final one, as the stage_prompts job fills them by default.
STAGE_TEMPLATES = {
    "ok": ("Stage ok. Current date: {now}", "{question}"),
    "commands": ("Stage commands. Current date: {now}", "Schedule: {schedule} Question: {question}"),
    "map": ("Stage map. Current date: {now}", "{question}"),
}
# Instructions the assistant works with. They equal those of the archived calls, so that a question
# asked before finds its replies in the archive.
ASSISTANT_TEMPLATES = {
    "ok": ("You screen questions for a campus parking helper. Reply !!!!!!!! if safe, ######## if unsure, else @@@@@@@@.", "{question}"),
    "commands": ("Turn the question into report requests. Answer with assignments inside a code fence.", "{question}"),
    "map": ("List campus places named in the question after !!!!!!!!, separated by commas, or reply @@@@@@@@.", "{question}"),
}
# Facilities listed per mentioned place in the final prompt.
NEAREST_IN_PROMPT = 10


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "messages")


def _completions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "completions")


def message_routing(spark: SparkSession, base: str) -> DataFrame:
    return M.message_routing(_messages(spark, base))


def clean_questions(spark: SparkSession, base: str) -> DataFrame:
    return M.clean_questions(_messages(spark, base))


def schedule_conversion(spark: SparkSession, base: str) -> DataFrame:
    return M.schedule_conversion(_messages(spark, base))


def decode_system_commands(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_system_commands(_messages(spark, base))


def format_local_times(spark: SparkSession, base: str) -> DataFrame:
    return M.format_local_times(_messages(spark, base))


def hash_usernames(spark: SparkSession, base: str) -> DataFrame:
    return M.hash_usernames(_messages(spark, base).select("username"),
                            read_table(spark, base, "profile_writes").select("username"))


def decode_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return Q.decode_verdicts(_completions(spark, base))


def moderate_questions(spark: SparkSession, base: str) -> DataFrame:
    return Q.moderate_questions(_completions(spark, base))


def decode_commands(spark: SparkSession, base: str) -> DataFrame:
    return Q.decode_commands(_completions(spark, base))


def normalize_days(spark: SparkSession, base: str) -> DataFrame:
    return Q.normalize_days(Q.decode_commands(_completions(spark, base)))


def normalize_times(spark: SparkSession, base: str) -> DataFrame:
    return Q.normalize_times(Q.decode_commands(_completions(spark, base)))


def serve_requests(spark: SparkSession, base: str, completions: DataFrame | None = None) -> DataFrame:
    """Every decoded request served at once. The decoded requests (one small row per command
    reply) are written once, since serving reads them in three branches."""
    checkpoint_root(spark)
    completions = _completions(spark, base) if completions is None else completions
    requests = Q.decode_commands(completions).checkpoint(eager=True)
    return Q.serve_requests(requests, read_table(spark, base, "garage_readings"))


def decode_locations(spark: SparkSession, base: str) -> DataFrame:
    return Q.decode_locations(_completions(spark, base))


def match_places(spark: SparkSession, base: str) -> DataFrame:
    return PL.match_places(Q.decode_locations(_completions(spark, base)), read_table(spark, base, "places"),
                           "location")


def place_grid_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return PL.grid_coordinates(read_table(spark, base, "places"), read_table(spark, base, "facilities"))


def _matched_once(matches: DataFrame) -> DataFrame:
    """The match table (one row per distinct location string) written once to the checkpoint
    folder: it is read by several branches, and each branch would otherwise re-evaluate the
    edit distances for every field it uses."""
    checkpoint_root(matches.sparkSession)
    return matches.checkpoint(eager=True)


def facility_distances(spark: SparkSession, base: str) -> DataFrame:
    matches = _matched_once(match_places(spark, base)).filter(F.col("place").isNotNull())
    return PL.facility_distances(matches, read_table(spark, base, "places"), read_table(spark, base, "facilities"))


def nearest_facilities(spark: SparkSession, base: str) -> DataFrame:
    mentions = Q.decode_locations(_completions(spark, base))
    places, facilities = read_table(spark, base, "places"), read_table(spark, base, "facilities")
    matches = _matched_once(PL.match_places(mentions, places, "location"))
    distances = PL.facility_distances(matches.filter(F.col("place").isNotNull()), places, facilities)
    return PL.nearest_facilities(mentions, matches, distances)


def parking_suggestions(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For every place asked about, the nearest garages that still had spots when the question was asked."""
    mentions = Q.decode_locations(_completions(spark, base))
    places, facilities = read_table(spark, base, "places"), read_table(spark, base, "facilities")
    matches = _matched_once(PL.match_places(mentions, places, "location"))
    ranked = PL.rank_distances(PL.facility_distances(matches.filter(F.col("place").isNotNull()), places, facilities))
    garages = facilities.select(F.col("ord").alias("facility_ord"), "garage_name")
    asked = M.unique_messages(_messages(spark, base).select("message_id", "seq", "ts")).select("message_id", F.col("ts").alias("asked_at"))
    named = PL.resolve_mentions(mentions, matches).select("message_id", "place").distinct().join(asked, "message_id")
    return PL.nearest_open_garages(named, ranked.join(garages, "facility_ord").drop("facility"), read_table(spark, base, "garage_readings"), k)


def garage_advice(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF) -> DataFrame:
    return PL.garage_advice(read_table(spark, base, "garage_readings"), read_table(spark, base, "facilities"), as_of)


def result_texts(spark: SparkSession, base: str, completions: DataFrame | None = None, nearest: int | None = None) -> DataFrame:
    """Per question and part, the text block of each served report and distance table. With
    ``nearest``, a distance table lists only so many facilities."""
    completions = _completions(spark, base) if completions is None else completions
    mentions = Q.decode_locations(completions)
    places, facilities = read_table(spark, base, "places"), read_table(spark, base, "facilities")
    matches = _matched_once(PL.match_places(mentions, places, "location"))
    ranked = PL.rank_distances(PL.facility_distances(matches.filter(F.col("place").isNotNull()), places, facilities))
    if nearest:
        ranked = ranked.filter(F.col("rank") <= nearest)
    # Rendering reads the few rows of the latest report several times.
    latest = garage_latest_report(spark, base).checkpoint(eager=True)
    return Q.result_texts(serve_requests(spark, base, completions), latest, PL.resolve_mentions(mentions, matches), ranked)


def combine_results(spark: SparkSession, base: str) -> DataFrame:
    """Per question, its result sets as one text: latest report, each requested day's
    average, then distance tables in mention order."""
    return Q.combine_results(result_texts(spark, base))


def _questions_with_profiles(spark: SparkSession, base: str) -> DataFrame:
    questions = _stored(M.routed(_messages(spark, base), "question").select(
        "message_id", "seq", "ts", "username", clean_question(F.col("content")).alias("question")), "questions")
    lookup = PR.profile_lookup(questions, read_table(spark, base, "profile_writes"))
    return questions.join(lookup.select("message_id", "schedule"), "message_id", "left")


def advice_text(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF) -> DataFrame:
    """The garage advice of all mapped and unmapped garages as one text table."""
    adv = garage_advice(spark, base, as_of)
    rows = adv.select(F.lit("data").alias("row_kind"), F.col("garage_name").alias("name"),
                      F.concat(F.col("fullness").cast("string"), F.lit("%")).alias("fullness"),
                      F.col("free_spots").cast("string").alias("free_spots"),
                      F.when(F.col("crowded"), "yes").otherwise("no").alias("crowded"),
                      F.when(F.col("recent"), "yes").otherwise("no").alias("recent"))
    caption = adv.agg(F.first("fallback").alias("f")).select(
        F.lit("footer").alias("row_kind"),
        F.when(F.col("f"), F.lit("Every on-campus garage is crowded: suggest off-campus parking."))
        .otherwise(F.lit("Data above is the latest reading of each garage.")).alias("name"),
        *[F.lit(None).cast("string").alias(c) for c in ("fullness", "free_spots", "crowded", "recent")])
    return render_text_table(rows.unionByName(caption), ["name", "fullness", "free_spots", "crowded", "recent"],
                             "name", "name")


def answer_context(spark: SparkSession, base: str, as_of: str = GARAGE_AS_OF, completions: DataFrame | None = None,
                   questions: DataFrame | None = None) -> DataFrame:
    """Per answerable question: question, asker's schedule, local time, its combined results (with
    the nearest facilities of each place) and the garage advice table, as the context of the final
    model call. ``completions`` holds the replies of the stages before it, ``questions`` the cleaned
    questions with their schedules, if they are at hand."""
    completions = _completions(spark, base) if completions is None else completions
    qs = _questions_with_profiles(spark, base) if questions is None else questions
    allowed = Q.moderate_questions(completions).filter(F.col("allowed")).select("message_id")
    results = Q.combine_results(result_texts(spark, base, completions, NEAREST_IN_PROMPT))
    advice = advice_text(spark, base, as_of).select(F.col("text")).scalar()
    ctx = qs.join(allowed, "message_id", "left_semi").join(results, "message_id", "left")
    context = Q.context_text(F.col("question"), F.col("schedule"), F.col("ts"), F.col("results"), advice)
    return ctx.select("message_id", "question", F.coalesce("schedule", F.lit("")).alias("schedule"),
                      Q.format_local_time(F.col("ts")).alias("local_time"),
                      F.coalesce("results", F.lit("")).alias("results"), context.alias("context"))


def build_prompts(spark: SparkSession, base: str, system_template: str = SYSTEM_TEMPLATE,
                  user_template: str = USER_TEMPLATE) -> DataFrame:
    return Q.build_prompts(_questions_with_profiles(spark, base), system_template, user_template)


def stage_prompts(spark: SparkSession, base: str, templates: dict[str, tuple[str, str]] = STAGE_TEMPLATES) -> DataFrame:
    """Screening, command and place prompts of every cleaned question."""
    return Q.stage_prompts(_questions_with_profiles(spark, base), templates)


def reusable_replies(spark: SparkSession, base: str) -> DataFrame:
    return Q.reusable_replies(_completions(spark, base))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Written once and read back, for steps that are read several times or that ask the model."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replies(prompts: DataFrame, archive: DataFrame, model_fn: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """The reply to each of ``prompts(message_id, stage, prompt)``. A prompt that the archive holds
    gets its archived reply; every other distinct prompt is sent to the model once."""
    keyed = _stored(prompts.withColumn("prompt_key", Q.prompt_key(F.col("prompt"))), "prompts")
    known = Q.reusable_replies(archive).select("stage", Q.prompt_key(F.col("prompt")).alias("prompt_key"), "response")
    answered = _stored(Q.answer_prompts(keyed, known, model_fn), "model-replies")
    # Most long prompts are sent by one message only, and stay where they were answered.
    shared = answered.filter("n_messages > 1").withColumnRenamed("message_id", "__first")
    others = keyed.drop("prompt").join(shared, ["stage", "prompt_key"]).filter(~F.col("message_id").eqNullSafe(F.col("__first")))
    columns = ["message_id", "stage", "prompt", "response"]
    replies = answered.select(*columns).unionByName(_stored(others.select(*columns), "shared-replies"))
    return replies.withColumn("flagged", F.lit(None).cast("boolean"))


def answer_stages(spark: SparkSession, base: str, recorded: DataFrame, model_fn: Callable[[pd.Series], pd.Series],
                  templates: dict[str, tuple[str, str]] = ASSISTANT_TEMPLATES, system_template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """All model calls of every question: the replies that ``recorded`` lacks for a question and stage.

    Every question is screened first. Only for those allowed are report requests and places asked
    for, decoded and served. The final prompt then holds the served tables, the nearest facilities,
    the garage advice, the asker's schedule and the local time."""
    archive, questions = _completions(spark, base), _stored(_questions_with_profiles(spark, base), "questions-with-schedules")
    open_stages = lambda prompts, have: prompts.join(have.select("message_id", "stage"), ["message_id", "stage"], "left_anti")
    screening = {stage: pair for stage, pair in templates.items() if stage == "ok"}
    decoding = {stage: pair for stage, pair in templates.items() if stage != "ok"}
    screened = _replies(open_stages(Q.stage_prompts(questions, screening), recorded), archive, model_fn)
    allowed = Q.moderate_questions(recorded.unionByName(screened)).filter("allowed")
    prompts = Q.stage_prompts(questions.join(allowed, "message_id", "left_semi"), decoding)
    decoded = _replies(open_stages(prompts, recorded), archive, model_fn)
    before_final = recorded.filter(F.col("stage") != "final").unionByName(screened).unionByName(decoded)
    message = lambda role, content: F.struct(F.lit(role).alias("role"), content.alias("content"))
    final = answer_context(spark, base, completions=before_final, questions=questions).select(
        "message_id", F.lit("final").alias("stage"),
        F.array(message("system", F.lit(system_template)), message("user", F.col("context"))).cast(PROMPT).alias("prompt"))
    return screened.unionByName(decoded).unionByName(_replies(final, archive, model_fn))


def complete_prompts(spark: SparkSession, base: str,
                     model_fn: Callable[[pd.Series], pd.Series] = Q.echo_model, out_dir: str | None = None) -> DataFrame:
    """One reply per question and stage (screening, commands, places, final), written once and read
    back. Archived replies to equal prompts are reused. The default model is the offline echo
    stand-in; pass a function that calls a real model."""
    replies = answer_stages(spark, base, _completions(spark, base).limit(0), model_fn).drop("flagged")
    out_dir = out_dir or new_work_dir(spark, "completions")
    replies.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def answer_fact_check(spark: SparkSession, base: str) -> DataFrame:
    """Percentages that final replies state for garages, next to the figures served for the question."""
    completions = _completions(spark, base)
    figures = FC.stated_figures(completions.filter("stage = 'final'"), read_table(spark, base, "facilities"))
    return FC.answer_fact_check(figures, Q.decode_commands(completions), read_table(spark, base, "garage_readings"))


def archive_completions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append screening, command and final-stage prompts and replies to the archive."""
    target = target or new_work_dir(spark, "completion-archive")
    Q.archive_rows(_completions(spark, base)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def question_answering(spark: SparkSession, base: str, archive_dir: str | None = None,
                       model_fn: Callable[[pd.Series], pd.Series] = Q.echo_model,
                       system_template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """One reply per incoming question.

    The replies recorded for a question decide what it may ask for; stages without one are asked
    now, from the archive of equal prompts or else from ``model_fn``. Rejected questions are refused
    with the strike count. The others get the reply to the final prompt, which holds the requested
    reports, distances, garage advice and schedule. Without an answer a fallback text is the reply.
    All prompts and replies are appended to the archive once."""
    target = archive_dir or new_work_dir(spark, "completion-archive")
    # The final prompt is asked anew, since it holds the newest tables.
    recorded = _completions(spark, base).filter(F.col("stage") != "final")
    replies = answer_stages(spark, base, recorded, model_fn, system_template=system_template)
    completions = recorded.unionByName(replies)
    Q.archive_rows(completions).write.mode("append").parquet(target)

    questions = M.routed(_messages(spark, base), "question").select("message_id", "username", "ts", "seq")
    verdicts = Q.moderate_questions(completions)
    checkpoint_root(spark)
    strikes = PR.strike_counts(M.rejected_questions(_messages(spark, base), verdicts).checkpoint(eager=True)).select("message_id", "refusal")
    joined = (questions.join(verdicts, "message_id", "left").join(strikes, "message_id", "left")
              .join(replies.filter(F.col("stage") == "final").select("message_id", F.col("response").alias("final")), "message_id", "left"))
    status = (F.when(F.col("allowed").isNull(), "unscreened").when(~F.col("allowed"), "refused")
              .when(F.col("final").isNotNull(), "answered").otherwise("no_answer"))
    reply = (F.when(F.col("allowed").isNull(), F.lit(Q.NOT_SCREENED)).when(~F.col("allowed"), F.col("refusal"))
             .otherwise(F.coalesce("final", F.lit(Q.NO_ANSWER))))
    return joined.select("message_id", "username", status.alias("status"), reply.alias("reply"))


_QUESTIONS_SQL = "(SELECT message_id, arg_min(content, seq) AS content FROM messages GROUP BY message_id)"

DECODE_VERDICTS_SQL = """
SELECT message_id, response, CASE WHEN contains(response, '!!!!!!!!') THEN 1
  WHEN contains(response, '########') THEN 2 ELSE 0 END AS verdict
FROM completions WHERE stage = 'ok'
"""

MODERATE_QUESTIONS_SQL = """
WITH v AS (SELECT message_id, coalesce(flagged, false) AS f, CASE WHEN contains(response, '!!!!!!!!') THEN 1
  WHEN contains(response, '########') THEN 2 ELSE 0 END AS verdict FROM completions WHERE stage = 'ok')
SELECT message_id, NOT bool_or(verdict = 0 OR f) AS allowed, NOT bool_or(verdict = 0 OR f) AND bool_or(verdict = 2) AS unsure
FROM v GROUP BY message_id
"""

FORMAT_LOCAL_TIMES_SQL = """
SELECT message_id, arg_min(ts, seq) AS ts, strftime(arg_min(ts, seq), '%A, %B %-d %Y %H:%M:%S') AS local_text
FROM messages GROUP BY message_id
"""

HASH_USERNAMES_SQL = """
SELECT username, sha256(username) AS username_hashed FROM (
  SELECT username FROM messages UNION SELECT username FROM profile_writes) WHERE username IS NOT NULL
"""

PLACE_GRID_COORDINATES_SQL = """
SELECT 'place' AS source, ord, name, 2 * (CAST(cell[2] AS INT) - 1) + (CAST(quadrant[2] AS INT) - 1) % 2 AS x,
       2 * (ascii(cell[1]) - 65) + (CAST(quadrant[2] AS INT) - 1) // 2 AS y FROM places
UNION ALL
SELECT 'facility', ord, name, 2 * (CAST(cell[2] AS INT) - 1) + (CAST(quadrant[2] AS INT) - 1) % 2,
       2 * (ascii(cell[1]) - 65) + (CAST(quadrant[2] AS INT) - 1) // 2 FROM facilities WHERE cell IS NOT NULL
"""

DECODE_LOCATIONS_SQL = """
WITH t AS (SELECT message_id, string_split(response, '!!!!!!!!')[-1] AS tail FROM completions
           WHERE stage = 'map' AND NOT contains(response, '@@@@@@@@')),
i AS (SELECT message_id, CASE WHEN contains(tail, ',') THEN list_transform(string_split(tail, ','), lambda x: trim(x))
                            ELSE [tail] END AS items FROM t)
SELECT message_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS location FROM i
"""

GARAGE_ADVICE_SQL = """
WITH l AS (SELECT rtrim(name) AS garage_name, arg_max(fullness, (time, id)) AS fullness, max(time) AS time
           FROM garage_readings GROUP BY 1),
j AS (SELECT l.garage_name, f.ord AS facility_ord, f.on_campus, f.capacity, l.fullness, l.time,
             CAST(floor(f.capacity * (100 - l.fullness) / 100.0) AS INTEGER) AS free_spots,
             l.fullness > 85 AS crowded, l.time >= TIMESTAMP '2025-12-14 11:30:00' AS recent
      FROM l JOIN facilities f ON f.garage_name = l.garage_name)
SELECT *, coalesce((SELECT bool_and(crowded) FROM j WHERE on_campus), true) AS fallback FROM j
"""


def question_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar date and channel: messages, routed questions, distinct users, rejected
    questions. Distinct users are counted exactly, by grouping on (date, channel, user)."""
    msgs = M.with_routes(M.unique_messages(_messages(spark, base)))
    verdicts = Q.moderate_questions(_completions(spark, base)).select("message_id", "allowed")
    m = msgs.join(verdicts, "message_id", "left").select(
        F.to_date("ts").alias("date"), "channel", "user_id",
        F.array_contains("routes", "question").alias("q"),
        (F.array_contains("routes", "question") & (F.col("allowed") == F.lit(False))).alias("rej"))
    per_user = m.groupBy("date", "channel", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("q").alias("nq"), F.count_if("rej").alias("nr"))
    return per_user.groupBy("date", "channel").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.sum("nq").cast("bigint").alias("n_questions"),
        F.count(F.lit(1)).alias("n_users"), F.sum("nr").cast("bigint").alias("n_rejected"))


def approx_daily_askers(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Questions per day (exact) and distinct askers per day estimated with HyperLogLog++
    (relative standard deviation ``rsd``)."""
    qs = M.routed(_messages(spark, base), "question")
    return qs.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_questions"), F.approx_count_distinct("user_id", rsd).alias("n_askers"))


REUSABLE_REPLIES_SQL = """
SELECT stage, prompt, count(*) AS n_calls, count(*) - 1 AS n_saved, count(DISTINCT response) AS n_replies,
       max(message_id) AS message_id, arg_max(response, (message_id, response)) AS response
FROM completions GROUP BY stage, prompt
"""

ARCHIVE_COMPLETIONS_SQL = """
SELECT message_id, stage, prompt, response FROM completions WHERE stage IN ('ok', 'commands', 'final')
"""
