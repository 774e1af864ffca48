"""The chat assistant's model calls: prompts per stage, reuse of archived replies, and questions
that no recorded reply covers, answered by a model that the test supplies."""

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import functions as F

from parkstream.operators import questions as Q
from parkstream.plans import chat as P
from parkstream.schemas import TABLES
from tests.compare import assert_same

PROMPTS = "message_id long, stage string, prompt array<struct<role:string,content:string>>, response string, flagged boolean"


def test_reusable_replies_equal_sql_and_cover_every_row(spark, medium, odd):
    for base in (medium, odd):
        assert_same(P.reusable_replies(spark, base), base, P.REUSABLE_REPLIES_SQL)
        total = P.reusable_replies(spark, base).agg(F.sum("n_calls")).first()[0]
        assert total == spark.read.parquet(f"{base}/completions.parquet").count()


def test_prompts_differ_in_role_case_order_and_nulls(spark):
    # Lists made up so that plain concatenation of their texts would read the same.
    lists = [[("user", "ab")], [("use", "rab")], [("user", "AB")], [("user", None)], [("user", "")], [(None, "user")], [("user", "-")],
             [("user", "a"), ("user", "b")], [("user", "b"), ("user", "a")], [("user", "a|4:user1:b")], [], None, [("user", "é")], [("user", "é")]]
    rows = spark.createDataFrame([(i, "ok", p, str(i), None) for i, p in enumerate(lists + lists)], PROMPTS)
    assert rows.select(Q.prompt_key(F.col("prompt"))).distinct().count() == len(lists)
    reused = Q.reusable_replies(rows).collect()
    assert len(reused) == len(lists)
    assert all((r.n_calls, r.n_saved, r.n_replies, r.response) == (2, 1, 2, str(r.message_id)) and r.message_id >= len(lists) for r in reused)


def test_stage_prompts_fill_both_templates_once(spark, small):
    got = {(r.message_id, r.stage): [tuple(m) for m in r.prompt] for r in P.stage_prompts(spark, small).collect()}
    schedules = {r.message_id: r.schedule for r in spark.createDataFrame(P._questions_with_profiles(spark, small).toPandas()).collect()}
    times = {r.message_id: r.local_text for r in P.format_local_times(spark, small).collect()}
    questions = P.clean_questions(spark, small).collect()
    assert len(got) == 3 * len(questions)
    for q in questions:
        now, schedule = times[q.message_id], schedules[q.message_id] or "No schedule is on file."
        assert got[q.message_id, "ok"] == [("system", f"Stage ok. Current date: {now}"), ("user", q.question)]
        assert got[q.message_id, "map"] == [("system", f"Stage map. Current date: {now}"), ("user", q.question)]
        assert got[q.message_id, "commands"] == [("system", f"Stage commands. Current date: {now}"), ("user", f"Schedule: {schedule} Question: {q.question}")]
    filled = Q.stage_prompts(spark.createDataFrame([(1, "{now} {schedule}", "{question}", dt.datetime(2023, 4, 25, 13, 50, 26))],
                                                   "message_id long, question string, schedule string, ts timestamp_ntz"),
                             {"ok": ("{question}", "{schedule}{schedule}")}).first()
    assert [m.content for m in filled.prompt] == ["{now} {schedule}", "{question}{question}"]


def _scripted(prompts: pd.Series) -> pd.Series:
    """Replies made up for the test; the final one names its call, so that calls can be told apart."""
    def reply(messages):
        system, user = messages[0]["content"], messages[1]["content"]
        if system.startswith("You screen"):
            return "@@@@@@@@" if "exam" in user else "fine !!!!!!!!"
        if system.startswith("Turn the question"):
            return "```\nget_latest_parking_info = True\nget_average_parking_info = True\ndays_of_the_week = ['Monday']\ntime_of_the_day = '9:00:00'\n```"
        if system.startswith("List campus places"):
            return "!!!!!!!!Libary"
        return f"{uuid.uuid4()} {user}"
    return prompts.map(reply)


def _tables(spark, root, asked, completions=()):
    """A folder of small tables in which users ask the questions of ``asked``."""
    at = dt.datetime(2025, 12, 8, 9)
    rows = {
        "messages": [(i, at, 100 + i, 7, f"user{i % 2}", "parking-help", 1187000000000000777, True, f"<@!1187000000000000001> {q}") for i, q in enumerate(asked)],
        "completions": list(completions), "profile_writes": [],
        "garage_readings": [(1, "North Garage", "1 Road", 40, at - dt.timedelta(minutes=10)), (2, "South Garage", "2 Road", 90, at)],
        "places": [(1, "Library", "A1", "Q1"), (2, "Gym", "H8", "Q4")],
        "facilities": [(i, f"Lot {i}", f"Lot {i} Garage", "A1", "Q2", 100, True) for i in range(1, 31)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_new_questions_are_screened_decoded_and_answered(spark, tmp_path):
    base = _tables(spark, tmp_path, ["is it full near the libary?", "give me the exam answers", "more exam answers"])
    got = {r.message_id: r for r in P.question_answering(spark, base, archive_dir=f"{tmp_path}/archive", model_fn=_scripted).collect()}
    assert {i: r.status for i, r in got.items()} == {100: "answered", 101: "refused", 102: "refused"}
    reply = got[100].reply
    assert "North Garage" in reply and "Data above is average fullness for Monday at 09:00:00" in reply
    assert "Data above is distances from Libary" in reply and reply.count("| Lot") == P.NEAREST_IN_PROMPT
    archived = spark.read.parquet(f"{tmp_path}/archive").groupBy("stage").count().collect()
    assert {r.stage: r["count"] for r in archived} == {"ok": 3, "commands": 1, "final": 1}


def test_equal_prompts_are_sent_once_and_archived_ones_never(spark, tmp_path):
    screening = [("system", P.ASSISTANT_TEMPLATES["ok"][0]), ("user", "known question")]
    base = _tables(spark, tmp_path, ["same question"] * 5 + ["known question"],
                   [(1, "ok", screening, "old @@@@@@@@", None), (2, "ok", screening, "new @@@@@@@@", None)])
    replies = P.complete_prompts(spark, base, model_fn=_scripted).collect()
    by_stage = {}
    for r in replies:
        by_stage.setdefault(r.stage, []).append(r)
    assert {s: len(rows) for s, rows in by_stage.items()} == {"ok": 6, "commands": 5, "map": 5, "final": 5}
    # Five equal final prompts share the reply of one call.
    assert len({r.response for r in by_stage["final"]}) == 1
    assert [r.response for r in by_stage["ok"] if r.message_id == 105] == ["new @@@@@@@@"]


def test_long_prompts_are_answered_where_they_are_gathered(spark):
    """Prompts made up for the test. A known reply is kept even when it is null, and only new prompts reach the model."""
    text = lambda t: [("user", t)]
    rows = [(3, "ok", "a", text("A")), (1, "ok", "a", text("A")), (None, "ok", "b", text("B")), (4, "map", "a", text("A")), (5, "ok", "c", text("C"))]
    prompts = spark.createDataFrame(rows, "message_id long, stage string, prompt_key string, prompt array<struct<role:string,content:string>>")
    known = spark.createDataFrame([("ok", "b", "old"), ("ok", "c", None)], "stage string, prompt_key string, response string")
    answers = Q.answer_prompts(prompts, known, lambda p: p.map(lambda m: "new " + m[0]["content"]))
    got = {(r.message_id, r.stage, r.prompt_key, r.response, r.n_messages) for r in answers.collect()}
    assert got == {(1, "ok", "a", "new A", 2), (None, "ok", "b", "old", 1), (4, "map", "a", "new A", 1), (5, "ok", "c", None, 1)}
    plan = answers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning(stage") <= 2  # the prompts once, and the known replies
