"""Column functions for chat messages and model replies: routing tests, question cleaning,
schedule folding, command decoding and day/time normalisation. All are JVM expressions,
including the folds, which use Spark's higher-order ``aggregate``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkstream.functions.html import strip_ws

# The assistant's own user id, the mention that addresses it and its chat category.
BOT_USER_ID = 1187000000000000001
BOT_MENTION = "<@!1187000000000000001>"
BOT_CATEGORY_ID = 1187000000000000777
# Longest question accepted, in characters, after removing the mention.
MAX_QUESTION_CHARS = 500

# Markers the screening model writes: safe, unsure, reject.
SAFE_MARK = "!!!!!!!!"
UNSURE_MARK = "########"
REJECT_MARK = "@@@@@@@@"

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Exact, case-sensitive day aliases accepted in requests.
DAY_ALIASES = {
    "M": "Monday", "Mon": "Monday", "Monday": "Monday", "monday": "Monday",
    "T": "Tuesday", "Tue": "Tuesday", "Tues": "Tuesday", "Tuesday": "Tuesday", "tuesday": "Tuesday",
    "W": "Wednesday", "Wed": "Wednesday", "Wednesday": "Wednesday", "wednesday": "Wednesday",
    "R": "Thursday", "Thu": "Thursday", "Thurs": "Thursday", "Thursday": "Thursday", "thursday": "Thursday",
    "F": "Friday", "Fri": "Friday", "Friday": "Friday", "friday": "Friday",
    "Sa": "Saturday", "Sat": "Saturday", "Saturday": "Saturday", "saturday": "Saturday",
    "Su": "Sunday", "Sun": "Sunday", "Sunday": "Sunday", "sunday": "Sunday",
}
INVALID_DAY = "Invalid day"
INVALID_TIME = "Invalid time"

# Schedule folding: a course code at the start of a line, and the words that mark a location.
COURSE_PATTERN = r"^[A-Z]+ \d+[A-Z]*-\d+[A-Z]*"
LOCATION_WORDS = ["Building", "Line", "TBA", "Boccardo"]


def lstrip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+", "")


def remove_first(text: Column, needle: str) -> Column:
    """``text`` with the first occurrence of ``needle`` removed."""
    at = F.instr(text, needle)
    return F.when(at > 0, F.concat(F.substring(text, F.lit(1), at - 1),
                                   F.substring(text, at + len(needle), F.lit(1 << 30)))).otherwise(text)


def without_mention(content: Column, mention: str = BOT_MENTION) -> Column:
    """Content with the first bot mention and then the leading whitespace removed."""
    return lstrip_ws(remove_first(content, mention))


def clean_question(content: Column, mention: str = BOT_MENTION) -> Column:
    """The question text: mention removed, then every '<...>' tag with the whitespace after it."""
    return F.regexp_replace(without_mention(content, mention), r"(?U)<[^>]*>\s*", "")


def routes(user_id: Column, content: Column, mentions_bot: Column, category_id: Column, channel: Column,
           bot_id: int = BOT_USER_ID, category: int = BOT_CATEGORY_ID, limit: int = MAX_QUESTION_CHARS,
           mention: str = BOT_MENTION) -> Column:
    """The handling labels of a message, in test order (see ``message_routing``)."""
    def labels(*xs: str) -> Column:
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")
    channel_labels = (F.when(F.contains(channel, F.lit("convert-schedule")), labels("schedule"))
                      .when(F.contains(channel, F.lit("system")), labels("system"))
                      .otherwise(labels()))
    question = F.when(mentions_bot, labels("question")).otherwise(labels())
    return (F.when(user_id == F.lit(bot_id), labels("ignored"))
            .when(F.startswith(F.lower(content), F.lit("ping?")), labels("ping"))
            .when(mentions_bot & (category_id != F.lit(category)), labels("wrong_category"))
            .when(mentions_bot & (F.char_length(without_mention(content, mention)) > limit), labels("too_long"))
            .otherwise(F.concat(question, channel_labels)))


def fold_schedule(content: Column) -> Column:
    """Pasted class-schedule lines folded into 'course: times, location' lines."""
    lines = F.split(strip_ws(content), "\n")
    init = F.struct(F.lit(None).cast("string").alias("course"), F.lit(None).cast("string").alias("times"),
                    F.lit(None).cast("string").alias("location"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, line: Column) -> Column:
        s = strip_ws(line)
        skip = F.startswith(line, F.lit("Class"))
        is_course = ~skip & acc["course"].isNull() & s.rlike(COURSE_PATTERN)
        is_times = ~skip & ~is_course & (F.contains(line, F.lit("AM")) | F.contains(line, F.lit("PM")))
        has_place = F.lit(False)
        for word in LOCATION_WORDS:
            has_place = has_place | F.contains(line, F.lit(word))
        is_place = ~skip & ~is_course & ~is_times & has_place
        course = F.when(is_course, s).otherwise(acc["course"])
        times = F.when(is_times, s).otherwise(acc["times"])
        place = F.when(is_place, s).otherwise(acc["location"])
        done = course.isNotNull() & times.isNotNull() & place.isNotNull()
        line_out = F.concat(course, F.lit(": "), times, F.lit(", "), place)
        return F.struct(F.when(done, F.lit(None)).otherwise(course).cast("string").alias("course"),
                        F.when(done, F.lit(None)).otherwise(times).cast("string").alias("times"),
                        F.when(done, F.lit(None)).otherwise(place).cast("string").alias("location"),
                        F.when(done, F.array_append(acc["out"], line_out)).otherwise(acc["out"]).alias("out"))

    return F.array_join(F.aggregate(lines, init, step)["out"], "\n")


def system_command(content: Column) -> Column:
    """Struct(endpoint, params, valid) of an operator command 'name key=value ...'."""
    stripped = strip_ws(content)
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"(?U)\s+"))
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    well_formed = F.forall(rest, lambda w: F.size(F.split(w, "=", -1)) == 2)
    entries = F.transform(rest, lambda w: F.struct(F.split(w, "=", -1)[0].alias("key"),
                                                   F.split(w, "=", -1)[1].alias("value")))
    keys = F.transform(entries, lambda e: e["key"])
    last_wins = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), lambda k: k == e["key"]))
    valid = (F.size(words) > 0) & well_formed
    return F.struct(F.get(words, 0).alias("endpoint"),
                    F.when(valid, F.map_from_entries(last_wins)).alias("params"),
                    valid.alias("valid"))


def verdict(response: Column) -> Column:
    """1 safe, 2 unsure, 0 reject or unreadable."""
    return (F.when(F.contains(response, F.lit(SAFE_MARK)), F.lit(1))
            .when(F.contains(response, F.lit(UNSURE_MARK)), F.lit(2))
            .otherwise(F.lit(0)))


def _after_last_assign(line: Column) -> Column:
    return F.element_at(F.split(line, " = ", -1), -1)


def decode_command_reply(response: Column) -> Column:
    """Struct(latest, average, days, time) read from the first code-fence line to the end."""
    lines = F.split(response, "\n", -1)
    fence_at = F.array_position(F.transform(lines, lambda x: F.contains(x, F.lit("```"))), True)
    read = F.when(fence_at > 0, F.slice(lines, fence_at.cast("int"), F.size(lines) - fence_at.cast("int") + 1)) \
        .otherwise(F.array().cast("array<string>"))
    init = F.struct(F.lit(None).cast("boolean").alias("latest"), F.lit(None).cast("boolean").alias("average"),
                    F.array().cast("array<string>").alias("days"), F.lit(None).cast("string").alias("time"))

    def step(acc: Column, raw: Column) -> Column:
        line = strip_ws(raw)
        value = _after_last_assign(line)
        is_latest = F.contains(line, F.lit("get_latest_parking_info"))
        is_average = ~is_latest & F.contains(line, F.lit("get_average_parking_info = "))
        is_days = ~is_latest & ~is_average & F.contains(line, F.lit("days_of_the_week"))
        is_time = ~is_latest & ~is_average & ~is_days & F.contains(line, F.lit("time_of_the_day"))
        bare = F.regexp_replace(F.regexp_replace(value, r"^[\[\]]+|[\[\]]+$", ""), "[\"']", "")
        items = F.filter(F.transform(F.split(bare, ",", -1), lambda x: strip_ws(x)), lambda x: x != "")
        return F.struct(F.when(is_latest, value == "True").otherwise(acc["latest"]).alias("latest"),
                        F.when(is_average, value == "True").otherwise(acc["average"]).alias("average"),
                        F.when(is_days, items).otherwise(acc["days"]).alias("days"),
                        F.when(is_time, F.regexp_replace(value, "^[\"']+|[\"']+$", "")).otherwise(acc["time"])
                        .alias("time"))

    return F.aggregate(read, init, step)


def normalize_day(raw: Column) -> Column:
    """A weekday name from an alias or a prefix of a weekday, else 'Invalid day'."""
    text = strip_ws(raw)
    aliases = F.create_map(*[F.lit(x) for kv in DAY_ALIASES.items() for x in kv])
    by_prefix = F.get(F.filter(F.array(*[F.lit(d) for d in WEEKDAYS]),
                               lambda d: F.startswith(F.lower(d), F.lower(text))), 0)
    return F.coalesce(F.try_element_at(aliases, text), by_prefix, F.lit(INVALID_DAY))


def normalize_time(raw: Column) -> Column:
    """'H:M:S' with one or two digits each, in range, zero-padded; else 'Invalid time'."""
    pattern = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
    h = F.regexp_extract(raw, pattern, 1)
    m = F.regexp_extract(raw, pattern, 2)
    s = F.regexp_extract(raw, pattern, 3)
    ok = raw.rlike(pattern) & (h.cast("int") <= 23) & (m.cast("int") <= 59) & (s.cast("int") <= 59)
    padded = F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0"))
    return F.when(ok, padded).otherwise(F.lit(INVALID_TIME))


def location_items(response: Column) -> Column:
    """Places named in a location reply: none after a reject marker; else the text after the
    last safe marker split on commas (trimmed, empty items kept), or one untrimmed item."""
    tail = F.element_at(F.split(response, SAFE_MARK, -1), -1)
    items = F.when(F.contains(tail, F.lit(",")), F.transform(F.split(tail, ",", -1), lambda x: strip_ws(x))) \
        .otherwise(F.array(tail))
    return F.when(F.contains(response, F.lit(REJECT_MARK)), F.array().cast("array<string>")).otherwise(items)
