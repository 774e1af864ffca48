"""The question pipeline at table scale: screening verdicts, decoded report requests, serving
all requests in one join, place mentions, combined result texts, prompts, model calls, the
completion archive and the final reply per question."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkstream.functions import text as T
from parkstream.functions.timefmt import format_local_time
from parkstream.operators.reports import ceil_mean, latest_rows, render_text_table
from parkstream.operators.totals import hour_sums, running_totals
from parkstream.schemas import PROMPT
from parkstream.series import GARAGE
from parkstream.session import checkpoint_root

ARCHIVED_STAGES = ["ok", "commands", "final"]
NO_SCHEDULE = "No schedule is on file."
REFUSAL = "You're not allowed to ask that."
NO_ANSWER = "Sorry, I couldn't find parking information for that question."
NOT_SCREENED = "Sorry, I couldn't check that question. Please ask it again."
NO_RESULTS = "No report or place was found for this question."


def decode_verdicts(completions: DataFrame) -> DataFrame:
    """Every screening reply (retries kept) as 1 safe, 2 unsure or 0 reject."""
    return completions.filter(F.col("stage") == "ok").select(
        "message_id", "response", T.verdict(F.col("response")).alias("verdict"))


def moderate_questions(completions: DataFrame) -> DataFrame:
    """Per question: rejected when any screening reply is a reject or any flag is set;
    unsure questions pass."""
    v = completions.filter(F.col("stage") == "ok").select(
        "message_id", T.verdict(F.col("response")).alias("verdict"), F.coalesce("flagged", F.lit(False)).alias("flag"))
    agg = v.groupBy("message_id").agg(
        F.bool_or((F.col("verdict") == 0) | F.col("flag")).alias("__rejected"),
        F.bool_or(F.col("verdict") == 2).alias("__any_unsure"))
    return agg.select("message_id", (~F.col("__rejected")).alias("allowed"),
                      (~F.col("__rejected") & F.col("__any_unsure")).alias("unsure"))


def decode_commands(completions: DataFrame) -> DataFrame:
    """Command replies as report requests (latest, average, days, time)."""
    req = T.decode_command_reply(F.col("response"))
    return completions.filter(F.col("stage") == "commands").select(
        "message_id", req["latest"].alias("latest"), req["average"].alias("average"),
        req["days"].alias("days"), req["time"].alias("time"))


def normalize_days(requests: DataFrame) -> DataFrame:
    """One row per requested day: position, raw text and weekday name or 'Invalid day'."""
    return requests.select("message_id", F.posexplode("days").alias("pos", "raw")).select(
        "message_id", (F.col("pos") + 1).cast("int").alias("position"), "raw", T.normalize_day(F.col("raw")).alias("day"))


def normalize_times(requests: DataFrame) -> DataFrame:
    """Requested time zero-padded, or 'Invalid time'."""
    return requests.filter(F.col("time").isNotNull()).select(
        "message_id", F.col("time").alias("raw"), T.normalize_time(F.col("time")).alias("time"))


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def weekday_answers(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """Data and total rows of the weekday report for every distinct (day, time) pair at once, from
    running totals of the readings. Totals and sums are written once: the steps after them read them
    several times, and would go through the whole history each time."""
    checkpoint_root(readings.sparkSession)
    per = hour_sums(running_totals(readings).checkpoint(eager=True), pairs).checkpoint(eager=True)
    mean = lambda n, s: ceil_mean(s, n).alias("value")
    data = per.select("day", "time", "name", mean(F.col("n_readings"), F.col("fullness_sum")))
    total = per.groupBy("day", "time").agg(F.sum("n_readings").alias("n"), F.sum("fullness_sum").alias("s")).select(
        "day", "time", F.lit(None).cast("string").alias("name"), mean(F.col("n"), F.col("s")))
    return data.unionByName(total)


def request_parts(requests: DataFrame) -> DataFrame:
    """Each decoded request as its parts, in one generate: a single status row when nothing
    can be served, else part 0 for the latest report and parts 1..n for the requested days
    (normalised, repeats kept), each with its status."""
    latest, average, time = _is_true(F.col("latest")), _is_true(F.col("average")), F.col("time")
    head = (F.when((~latest & ~average) | (average & time.isNull()), F.lit("not_available"))
            .when(average & ((F.size("days") == 0) | (time == "None")), F.lit("empty")))

    def part(n, report, day, tm) -> Column:
        return F.struct(F.lit(n).cast("int").alias("part") if not isinstance(n, Column) else n.cast("int").alias("part"),
                        F.lit(report).cast("string").alias("report"), day.cast("string").alias("day"),
                        tm.cast("string").alias("time"))

    none = F.lit(None)
    only_head = F.array(part(None, None, none, none))
    latest_part = F.array(part(0, "latest", none, none))
    no_parts = F.array().cast("array<struct<part:int,report:string,day:string,time:string>>")
    day_parts = F.transform("days", lambda d, i: part(i + 1, "average", T.normalize_day(d), T.normalize_time(time)))
    parts = F.when(head.isNotNull(), only_head).otherwise(
        F.concat(F.when(latest, latest_part).otherwise(no_parts), F.when(average, day_parts).otherwise(no_parts)))
    exploded = requests.select("message_id", head.alias("__head"), F.explode(parts).alias("p"))
    status = (F.when(F.col("__head").isNotNull(), F.col("__head"))
              .when(F.col("p.day") == T.INVALID_DAY, "invalid_day")
              .when(F.col("p.time") == T.INVALID_TIME, "invalid_time").otherwise("ok"))
    return exploded.select("message_id", "p.part", "p.report", "p.day", "p.time", status.alias("status"))


def part_answers(parts: DataFrame, readings: DataFrame) -> DataFrame:
    """The rows (name, value) that answer each distinct report, day and time of the servable
    ``parts``: the latest report once, and the weekday report per requested day and time. Absent
    days and times are ''."""
    latest = latest_rows(readings.withColumn("name", F.rtrim("name")), GARAGE).select(
        F.lit("latest").alias("report"), F.lit("").alias("day"), F.lit("").alias("time"), "name",
        F.col("fullness").cast("bigint").alias("value"))
    averages = weekday_answers(parts.filter((F.col("status") == "ok") & (F.col("report") == "average")), readings)
    return latest.unionByName(averages.select(F.lit("average").alias("report"), "day", "time", "name", "value"))


def serve_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Answer every decoded request: the latest garage report (part 0) and one weekday
    average per requested day (parts 1..n), with a status per part.

    All requests are served by one equi-join of their parts with the answers, keyed by
    (report, day, time). The answers are few, and written once."""
    cols = ["message_id", "part", "report", "day", "time", "name", "value", "status"]
    parts = request_parts(requests)
    unserved = parts.filter(F.col("status") != "ok").select(
        "message_id", "part", "report", "day", "time", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("bigint").alias("value"), "status")
    checkpoint_root(readings.sparkSession)
    answers = part_answers(parts, readings).checkpoint(eager=True).withColumnsRenamed({"day": "__day", "time": "__time"})
    keyed = (parts.filter(F.col("status") == "ok").withColumn("__day", F.coalesce("day", F.lit("")))
             .withColumn("__time", F.coalesce("time", F.lit(""))))
    served = keyed.join(answers, ["report", "__day", "__time"], "inner")
    return unserved.select(*cols).unionByName(served.select(*cols))


def decode_locations(completions: DataFrame) -> DataFrame:
    """Places named in each location reply, in mention order."""
    return completions.filter(F.col("stage") == "map").select(
        "message_id", F.posexplode(T.location_items(F.col("response"))).alias("pos", "location")).select(
        "message_id", (F.col("pos") + 1).cast("int").alias("position"), "location")


def result_texts(served: DataFrame, latest_report: DataFrame, mentions: DataFrame, ranked_distances: DataFrame) -> DataFrame:
    """Per question and part, one text block: report tables for served parts (latest first,
    then days as requested), then one distance table per mentioned place.

    Every distinct table is rendered once: the latest report with its ties and newest time, a
    report table per (day, time) and a distance table body per place (at most the places table).
    Questions and mentions then pick theirs up, and only the per-mention caption is added row by
    row. ``latest_report`` holds data rows and a caption; ``mentions`` holds message_id, position,
    location and the matched place."""
    ok = served.filter(F.col("status") == "ok")
    latest_text = render_text_table(latest_report, ["fullness", "name"], "name", "name").select("text").scalar()
    latest_parts = ok.filter(F.col("report") == "latest").select("message_id", "part").distinct().withColumn("text", latest_text)

    key = ["day", "time"]
    averages = ok.filter(F.col("report") == "average")
    table_rows = averages.select(*key, "name", "value").distinct().select(
        *key, F.when(F.col("name").isNull(), "total").otherwise("data").alias("row_kind"), "name",
        F.concat(F.col("value").cast("string"), F.lit("%")).alias("fullness"))
    captions = averages.select(*key).distinct().select(
        *key, F.lit("footer").alias("row_kind"),
        F.concat(F.lit("Data above is average fullness for "), F.col("day"), F.lit(" at "), F.col("time")).alias("name"),
        F.lit(None).cast("string").alias("fullness"))
    tables = render_text_table(table_rows.unionByName(captions), ["fullness", "name"], "name", "name", key)
    parts = averages.select("message_id", "part", *key).distinct().join(tables, key, "inner")
    others = served.filter(F.col("status") != "ok").select(
        "message_id", F.coalesce(F.col("part"), F.lit(0)).alias("part"),
        F.concat(F.lit("No data ("), F.col("status"), F.lit(")")).alias("text"))
    report_parts = parts.select("message_id", "part", "text").unionByName(latest_parts).unionByName(others).select(
        "message_id", F.lit(0).alias("section"), F.col("part").alias("item"), "text")

    dist_rows = ranked_distances.select("place", F.lit("data").alias("row_kind"), F.col("facility").alias("name"),
                                        F.col("distance").cast("string").alias("distance"), "rank")
    dist_caps = ranked_distances.select("place").distinct().select(
        "place", F.lit("footer").alias("row_kind"), F.lit("").alias("name"),
        F.lit(None).cast("string").alias("distance"), F.lit(0).alias("rank"))
    bodies = render_text_table(dist_rows.unionByName(dist_caps), ["name", "distance"], "name", "rank", ["place"],
                               framed=False)
    dist_text = F.concat_ws("\n", F.lit("```"), F.col("text"),
                            F.concat(F.lit("Data above is distances from "), F.col("location")), F.lit("```"))
    dist_parts = mentions.join(bodies, "place", "inner").select(
        "message_id", F.lit(1).alias("section"), F.col("position").alias("item"), dist_text.alias("text"))
    return report_parts.unionByName(dist_parts)


def combine_results(texts: DataFrame) -> DataFrame:
    """One text per question: its blocks in section and item order, separated by blank lines.
    A question's blocks are bounded by its requested days and mentioned places."""
    ordered = F.array_sort(F.collect_list(F.struct("section", "item", "text")))
    return texts.groupBy("message_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["text"]), "\n\n").alias("results"))


def context_text(question: Column, schedule: Column, ts: Column, results: Column, advice: Column) -> Column:
    """What the final model call is told: question, schedule, local time, result texts and garage
    advice. A missing schedule or result is said in words."""
    on_file = F.when(F.coalesce(schedule, F.lit("")) == "", F.lit(NO_SCHEDULE)).otherwise(schedule)
    return F.concat_ws("\n\n", F.concat(F.lit("Question: "), question), F.concat(F.lit("Schedule: "), on_file),
                       F.concat(F.lit("Local time: "), format_local_time(ts)), F.coalesce(results, F.lit(NO_RESULTS)), advice)


_PLACEHOLDER = re.compile(r"(\{question\}|\{schedule\}|\{now\})")


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """The template with each '{name}' replaced by its column; inserted text is not scanned
    again, because the template is split into literals and columns once."""
    parts = [p for p in _PLACEHOLDER.split(template) if p != ""]
    cols = [values[p[1:-1]] if _PLACEHOLDER.fullmatch(p) else F.lit(p) for p in parts]
    return F.concat(*cols) if cols else F.lit("")


def _filled_prompt(system_template: str, user_template: str) -> Column:
    """A system and a user message, filled from the columns question, schedule and ts."""
    schedule = F.when(F.coalesce(F.col("schedule"), F.lit("")) == "", F.lit(NO_SCHEDULE)).otherwise(F.col("schedule"))
    values = {"question": F.col("question"), "schedule": schedule, "now": format_local_time(F.col("ts"))}
    return F.array(*[F.struct(F.lit(role).alias("role"), fill_template(template, values).alias("content"))
                     for role, template in (("system", system_template), ("user", user_template))]).cast(PROMPT)


def build_prompts(questions: DataFrame, system_template: str, user_template: str) -> DataFrame:
    """``questions`` holds message_id, question, schedule and ts; the prompt is the unchanged
    system template and a user message filled from its template."""
    filled = _filled_prompt("", user_template)
    system = F.struct(F.lit("system").alias("role"), F.lit(system_template).alias("content"))
    return questions.select("message_id", F.array(system, filled[1]).cast(PROMPT).alias("prompt"))


def stage_prompts(questions: DataFrame, templates: dict[str, tuple[str, str]]) -> DataFrame:
    """The prompt of every question and stage. ``templates`` gives each stage's system and user
    template; both may hold '{question}', '{schedule}' and '{now}'."""
    prompts = [F.struct(F.lit(stage).alias("stage"), _filled_prompt(*pair).alias("prompt")) for stage, pair in templates.items()]
    return questions.select("message_id", F.inline(F.array(*prompts)))


def prompt_key(prompt: Column) -> Column:
    """A digest that two prompts share only when they hold equal roles and contents in the same
    order. Every text is preceded by its length, so no two lists read the same."""
    part = lambda text: F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    messages = F.transform(prompt, lambda m: F.concat(part(m["role"]), part(m["content"])))
    return F.sha2(F.concat_ws("|", F.coalesce(F.size(prompt), F.lit(-1)).cast("string"), messages), 256)


def reusable_replies(completions: DataFrame) -> DataFrame:
    """Per stage and distinct prompt, how often the model was asked, how many calls reuse saves, and
    the reply to reuse: the one of the greatest message_id (then the last in byte order).

    Equal replies to one prompt are counted before they are compared, so a prompt that everyone
    sends does not gather in one task."""
    replies = completions.groupBy("stage", "prompt", "response").agg(
        F.count(F.lit(1)).alias("n"), F.max("message_id").alias("message_id"))
    newest = F.max(F.struct("message_id", "response"))
    return replies.groupBy("stage", "prompt").agg(
        F.sum("n").alias("n_calls"), F.count("response").alias("n_replies"), newest.alias("__newest")).select(
        "stage", "prompt", "n_calls", (F.col("n_calls") - 1).alias("n_saved"), "n_replies",
        F.col("__newest.message_id").alias("message_id"), F.col("__newest.response").alias("response"))


def answer_prompts(prompts: DataFrame, known: DataFrame, model_fn: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Every distinct prompt of ``prompts(message_id, stage, prompt_key, prompt)`` once, with its reply, the
    least message_id that sends it and the number of messages that do.

    The reply is that of ``known(stage, prompt_key, response)``, else the model's. ``model_fn`` receives a
    pandas Series of prompts (lists of {role, content}) and returns a Series of replies. It runs inside
    Arrow-batched Python tasks. Write the result once before anything branches on it, since reading it
    again would call the model again. Prompts are long, so they are shuffled once and their replies not at all."""
    def call(prompt: pd.Series, is_new: pd.Series) -> pd.Series:
        replies = pd.Series([None] * len(prompt), dtype=object)
        if is_new.any():
            replies[is_new.to_numpy()] = list(model_fn(prompt[is_new].reset_index(drop=True)))
        return replies

    ask = F.pandas_udf(call, "string").asNondeterministic()
    distinct = prompts.groupBy("stage", "prompt_key").agg(
        F.first("prompt").alias("prompt"), F.min("message_id").alias("message_id"), F.count(F.lit(1)).alias("n_messages"))
    found = known.select("stage", "prompt_key", F.col("response").alias("__known"), F.lit(True).alias("__found"))
    is_new = F.col("__found").isNull()
    return distinct.join(found, ["stage", "prompt_key"], "left").withColumn("__new", ask("prompt", is_new)).select(
        "message_id", "stage", "prompt_key", "prompt", F.when(is_new, F.col("__new")).otherwise(F.col("__known")).alias("response"), "n_messages")


def echo_model(prompts: pd.Series) -> pd.Series:
    """A deterministic offline stand-in for a chat model: replies with the user message."""
    def reply(messages) -> str:
        users = [m["content"] for m in messages if m["role"] == "user"]
        return "Echo: " + (users[-1] if users else "")
    return prompts.map(reply)


def archive_rows(completions: DataFrame) -> DataFrame:
    """Screening, command and final-stage prompts and replies (retries kept)."""
    return completions.filter(F.col("stage").isin(ARCHIVED_STAGES)).select("message_id", "stage", "prompt", "response")


def refusal_text(strikes: Column) -> Column:
    return F.when(strikes <= 1, F.lit(REFUSAL)).otherwise(
        F.concat(F.lit("You're not allowed to ask that. I've had to tell you "), strikes.cast("string"), F.lit(" times.")))
