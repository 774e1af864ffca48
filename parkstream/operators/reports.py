"""Reports over a stored series: latest state, the same time yesterday and last week, the
typical level for a weekday and hour, and freshness. Each report is typed rows plus caption
rows, told apart by ``row_kind``; formatting into text is a last, separate step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkstream.functions import timefmt as tf
from parkstream.series import Series

CAPTION_LATEST = "Data above is current through the most recent time: "
CAPTION_WINDOW = "Data above is for "
CAPTION_AVERAGE = "Data above is average {measure} for {day} at {time}"

# Output column holding the value in the weekday report of each series.
WEEKDAY_VALUE_COLUMN = {"garage": "fullness", "shuttle": "average_time_to_departure"}


def format_measure(value: Column, s: Series) -> Column:
    """Integer value as text with the series unit ('36%', '-1 minutes'); NULL stays NULL."""
    return F.concat(value.cast("bigint").cast("string"), F.lit(s.unit))


def ceil_mean(total: Column, count: Column) -> Column:
    """Mean rounded up, exact for integer inputs (sum and count are exact longs)."""
    return F.ceil(total.cast("double") / count.cast("double")).cast("bigint")


def newest_per_key(df: DataFrame, s: Series) -> DataFrame:
    return df.groupBy(s.key).agg(F.max(s.time).alias("__newest"))


def latest_rows(df: DataFrame, s: Series, newest: DataFrame | None = None) -> DataFrame:
    """Every row whose time equals its key's greatest time (ties and repeats kept).

    The per-key maximum is a partial/final aggregate. It has one row per garage or stop and is
    broadcast, so the history is read twice but never shuffled."""
    newest = newest if newest is not None else newest_per_key(df, s)
    return df.join(F.broadcast(newest), (df[s.key] == newest[s.key]) & (df[s.time] == newest["__newest"]), "left_semi")


def latest_one_per_key(df: DataFrame, s: Series, cols: list[str]) -> DataFrame:
    """Exactly one row per key: greatest time, ties broken by the greatest arrival id."""
    rest = [c for c in cols if c != s.key]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(F.col(s.time), F.col(s.id)))
    return (df.groupBy(s.key).agg(picked.alias("__row"))
            .select(*[F.col(s.key) if c == s.key else F.col("__row")[c].alias(c) for c in cols]))


def latest_report(df: DataFrame, s: Series) -> DataFrame:
    """Latest value of every key, ties kept, plus a caption naming the table's newest time."""
    newest = newest_per_key(df, s)
    data = latest_rows(df, s, newest).select(
        F.lit("data").alias("row_kind"), F.col(s.id).cast("bigint").alias(s.id), F.col(s.key),
        format_measure(F.col(s.value), s).alias(s.value))
    footer = newest.agg(F.max("__newest").alias("__max")).select(
        F.lit("footer").alias("row_kind"), F.lit(None).cast("bigint").alias(s.id),
        F.concat(F.lit(CAPTION_LATEST), tf.format_report_time(F.col("__max"))).alias(s.key),
        F.lit(None).cast("string").alias(s.value))
    return data.unionByName(footer)


def filter_time_range(df: DataFrame, s: Series, lo: datetime, hi: datetime) -> DataFrame:
    """Half-open range [lo, hi) on the raw time column, so Parquet receives the filter."""
    return df.filter((F.col(s.time) >= tf.ntz(lo)) & (F.col(s.time) < tf.ntz(hi)))


def window_report(df: DataFrame, s: Series, lo: datetime, hi: datetime) -> DataFrame:
    """Rounded-up mean per key over [lo, hi), plus a caption giving the window."""
    value_col = f"avg_{s.value}"
    per_key = filter_time_range(df, s, lo, hi).groupBy(s.key).agg(
        F.sum(s.value).alias("__sum"), F.count(F.lit(1)).alias("__n"))
    data = per_key.select(F.lit("data").alias("row_kind"), F.col(s.key),
                          format_measure(ceil_mean(F.col("__sum"), F.col("__n")), s).alias(value_col))
    caption = f"{CAPTION_WINDOW}{tf.report_text(lo)} to {tf.report_text(hi)}"
    footer = df.sparkSession.range(1).select(
        F.lit("footer").alias("row_kind"), F.lit("").alias(s.key), F.lit(caption).alias(value_col))
    return data.unionByName(footer)


def yesterday_report(df: DataFrame, s: Series, as_of: datetime | str) -> DataFrame:
    """The hour centred on this time yesterday: [as_of - 24h30m, as_of - 23h30m)."""
    return window_report(df, s, tf.shift(as_of, days=-1, minutes=-30), tf.shift(as_of, days=-1, minutes=30))


def last_week_report(df: DataFrame, s: Series, as_of: datetime | str) -> DataFrame:
    """The 30 minutes ending one week ago: [as_of - 168h30m, as_of - 168h)."""
    return window_report(df, s, tf.shift(as_of, hours=-168, minutes=-30), tf.shift(as_of, hours=-168))


def filter_weekday_window(df: DataFrame, s: Series, day: str, time: str) -> DataFrame:
    """One weekday (case ignored) and the closed hour of day ending at ``time``; no wrap at
    midnight."""
    end = tf.parse_clock(time)
    tod = tf.seconds_of_day(F.col(s.time))
    return df.filter((F.lower(tf.weekday_name(F.col(s.time))) == day.lower())
                     & (tod >= F.lit(end - 3600)) & (tod <= F.lit(end)))


def weekday_sums(df: DataFrame, s: Series, day: str, time: str) -> DataFrame:
    return filter_weekday_window(df, s, day, time).groupBy(s.key).agg(
        F.sum(s.value).alias("__sum"), F.count(F.lit(1)).alias("__n"))


def weekday_report(df: DataFrame, s: Series, day: str, time: str) -> DataFrame:
    """Rounded-up mean per key for one weekday and hour, a row-weighted total and a caption
    repeating the total. Total and caption come from the per-key sums, not a second scan."""
    value_col = WEEKDAY_VALUE_COLUMN[s.name]
    per_key = weekday_sums(df, s, day, time)
    data = per_key.select(F.lit("data").alias("row_kind"), F.col(s.key),
                          format_measure(ceil_mean(F.col("__sum"), F.col("__n")), s).alias(value_col))
    grand = per_key.agg(F.sum("__sum").alias("__sum"), F.sum("__n").alias("__n"))
    total_text = format_measure(ceil_mean(F.col("__sum"), F.col("__n")), s)
    total = grand.filter(F.col("__n") > 0).select(
        F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias(s.key), total_text.alias(value_col))
    caption = CAPTION_AVERAGE.format(measure=s.measure, day=day, time=time)
    footer = grand.select(F.lit("footer").alias("row_kind"), F.lit(caption).alias(s.key), total_text.alias(value_col))
    return data.unionByName(total).unionByName(footer)


def freshness(df: DataFrame, s: Series) -> DataFrame:
    """Newest time and row count per key, plus the whole series (key NULL)."""
    per_key = df.groupBy(s.key).agg(F.max(s.time).alias("newest"), F.count(F.lit(1)).alias("n_rows"))
    overall = per_key.agg(F.max("newest").alias("newest"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    return (per_key.select(F.lit(s.name).alias("series"), F.col(s.key).alias("key"), "newest", "n_rows")
            .unionByName(overall.filter(F.col("n_rows") > 0).select(
                F.lit(s.name).alias("series"), F.lit(None).cast("string").alias("key"), "newest", "n_rows")))


def concat_column(df: DataFrame, group_cols: list[str], order_col: str, col: str = "parking_info") -> DataFrame:
    """Per group, the non-empty values of ``col`` in ``order_col`` order, each followed by a
    newline ('' when there are none). Meant for report-sized groups (one reply each)."""
    values = F.filter(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(col).alias("v")))),
                      lambda x: x["v"].isNotNull() & (x["v"] != ""))
    text = F.array_join(F.transform(values, lambda x: F.concat(x["v"], F.lit("\n"))), "")
    return df.groupBy(*group_cols).agg(F.coalesce(text, F.lit("")).alias(col))


def report_json(report: DataFrame, cols: list[str]) -> DataFrame:
    """One JSON object per report row with exactly ``cols`` as keys; NULL values are kept."""
    return report.select(F.to_json(F.struct(*[F.col(c) for c in cols]),
                                   {"ignoreNullFields": "false"}).alias("json"))


def render_text_table(report: DataFrame, columns: list[str], caption_col: str, order_col: str,
                      group_cols: list[str] | None = None, framed: bool = True) -> DataFrame:
    """One padded text table per group of a report, inside a code fence.

    Widths are the longest header or cell over the non-caption rows (a NULL cell counts as 4
    characters); rows with a NULL cell are not printed; the caption closes the table. Every
    group is one report, so the lines gathered per group are bounded by the report's keys.
    With ``framed=False`` only header, rule and rows are returned (column ``text``), for
    callers that add the caption and fence themselves."""
    keys = list(group_cols or [])
    if not keys:
        report = report.withColumn("__report", F.lit(0))
        keys = ["__report"]
    body = report.filter(F.col("row_kind") != "footer")
    widths = body.groupBy(*keys).agg(*[
        F.max(F.length(F.coalesce(F.col(c).cast("string"), F.lit("NULL")))).alias(f"__w_{c}") for c in columns])
    captions = report.filter(F.col("row_kind") == "footer").select(*keys, F.col(caption_col).alias("__caption"))

    def line(cells: list[Column]) -> Column:
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))

    def width(c: str) -> Column:
        return F.greatest(F.lit(len(c)), F.coalesce(F.col(f"__w_{c}"), F.lit(0)))

    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    rows = body.filter(complete).join(widths, keys, "inner").select(
        *keys, F.col(order_col).alias("__order"),
        line([F.rpad(F.col(c).cast("string"), width(c), " ") for c in columns]).alias("__line"))
    lines = rows.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__order", "__line"))),
                                 lambda x: x["__line"]), "\n").alias("__body"))
    frame = captions.join(widths, keys, "left").join(lines, keys, "left")
    header = line([F.rpad(F.lit(c), width(c), " ") for c in columns])
    rule = F.concat(F.lit("+"), F.concat_ws("+", *[F.repeat(F.lit("-"), width(c) + 2) for c in columns]), F.lit("+"))
    if framed:
        text = F.concat_ws("\n", F.lit("```"), header, rule, F.col("__body"), F.col("__caption"), F.lit("```"))
    else:
        text = F.concat_ws("\n", header, rule, F.col("__body"))
    out_keys = [k for k in keys if k != "__report"]
    return frame.select(*out_keys, text.alias("text"))
