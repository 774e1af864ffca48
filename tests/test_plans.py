"""Physical-plan checks: filters reach the Parquet scan, only needed columns are read,
ordered scans are windowed inside bounded blocks, and no Python runs in JVM-only jobs."""
from parkstream.plans import analytics, chat, ingest, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_time_window_is_pushed_to_parquet(spark, small):
    text = _formatted(reports.garage_yesterday_report(spark, small))
    assert "GreaterThanOrEqual(time,2025-12-13T11:30)" in text and "LessThan(time,2025-12-13T12:30)" in text
    assert "ReadSchema: struct<name:string,fullness:int,time:timestamp_ntz>" in text


def test_commands_scan_reads_only_needed_columns(spark, small):
    text = _formatted(chat.decode_commands(spark, small))
    assert "EqualTo(stage,commands)" in text
    assert "prompt" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_ordered_scans_window_inside_blocks(spark, small):
    for df in (ingest.late_reading_audit(spark, small), analytics.reading_jumps(spark, small)):
        plan = _plan(df)
        windows = [line for line in plan.split("\n") if "Window [" in line]
        assert windows and all("__blk" in line for line in windows)


def test_no_python_in_jvm_jobs(spark, small):
    for job in (reports.garage_weekday_report, ingest.extract_garage_readings, ingest.eta_changes,
                chat.schedule_conversion, chat.decode_commands, chat.serve_requests, chat.match_places,
                analytics.full_episodes):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan, job.__name__


def _held_before_exchange(plan: str, node: str) -> list[str]:
    """Lines of ``node`` that read their rows without an exchange below them."""
    lines = plan.split("\n")
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    below = lambda i: lines[i + 1:next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))]
    return [line for i, line in enumerate(lines) if line.lstrip(" :+-").startswith(node) and not any("Exchange" in x for x in below(i))]


def test_combined_answers_do_not_go_back_to_the_history(spark, small):
    assert not any("garage_readings" in file for file in chat.combine_results(spark, small).inputFiles())


def test_latest_rows_do_not_shuffle_the_history(spark, small):
    plan = _plan(reports.garage_latest_report(spark, small))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
