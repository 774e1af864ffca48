"""Garages by campus: free spots and crowding through time, closures, and the garage to use for each class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkstream.functions.text import WEEKDAYS
from parkstream.functions.timefmt import weekday_name
from parkstream.operators.places import CROWDED_ABOVE, grid_xy
from parkstream.operators.questions import weekday_answers
from parkstream.operators.sequential import Scan, keyed_scan, time_block, with_previous

SLOT_MINUTES = 30
# Days of half hours that one task scans at a time.
SCAN_SECONDS = 30 * 86400
# 'COURSE: DAYS TIME, LOCATION'. The course ends at the first ': '.
CLASS_LINE = r"(?s)\A((?:(?!: ).)+): ((?:Mo|Tu|We|Th|Fr|Sa|Su)+) ((?:0?[1-9]|1[0-2]):[0-5][0-9][AP]M)[^,]*, (.*)\z"


def half_hour(time: Column) -> Column:
    """Start of the half hour that holds a wall-clock time."""
    return F.timestamp_add("SECOND", -(F.minute(time) % SLOT_MINUTES * 60 + F.second(time)), time)


def garage_campuses(facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """(name, capacity, campus) of every garage that has both."""
    capacity = facilities.groupBy(F.col("garage_name").alias("name")).agg(F.min_by("capacity", "ord").alias("capacity"))
    campus = sites.filter("kind = 'garage'").groupBy("name").agg(F.min_by("campus", "site_id").alias("campus"))
    return capacity.join(campus, "name")


def last_per_half_hour(readings: DataFrame) -> DataFrame:
    """(name, half_hour, fullness) of each garage's last reading in every half hour that has one."""
    return readings.groupBy(F.rtrim("name").alias("name"), half_hour(F.col("time")).alias("half_hour")).agg(
        F.max_by("fullness", F.struct("time", "id")).alias("fullness"))


def free_spot_steps(readings: DataFrame, facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """Free spots of each garage after every half hour in which it reported, next to those before.

    Each step changes its campus's spots by the difference, so the campus's level at any time is a
    running sum of steps, and no garage is looked up for half hours in which it was silent."""
    last = (last_per_half_hour(readings).join(garage_campuses(facilities, sites), "name")
            .withColumn("free", F.floor(F.col("capacity") * (100 - F.col("fullness")) / 100)))
    return with_previous(last, ["name"], ["half_hour"], time_block("half_hour", SCAN_SECONDS), ["free"])


def on_campus_garages(facilities: DataFrame) -> DataFrame:
    """Names of the garages on the campus map."""
    first = facilities.groupBy(F.rtrim("garage_name").alias("name")).agg(F.min_by("on_campus", "ord").alias("on_campus"))
    return first.filter("on_campus").select("name")


def site_campuses(sites: DataFrame, kind: str) -> DataFrame:
    return sites.filter(F.col("kind") == kind).groupBy(F.rtrim("name").alias("name")).agg(F.min_by("campus", "site_id").alias("campus"))


def campus_free_spots(readings: DataFrame, facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """Free spots of each campus at the end of every half hour in which one of its garages reported."""
    steps = free_spot_steps(readings, facilities, sites)
    first = ~F.col("prev__exists")
    changes = steps.groupBy("campus", "half_hour").agg(
        F.count(F.lit(1)).alias("n_current"), F.count_if(first).alias("garages"),
        F.sum(F.when(first, F.col("capacity")).otherwise(0)).alias("spots"),
        F.sum(F.col("free") - F.coalesce("prev_free", F.lit(0))).alias("freed"))
    scans = [Scan(out, "sum", F.col(change), inclusive=True)
             for out, change in (("n_garages", "garages"), ("capacity", "spots"), ("free_spots", "freed"))]
    return keyed_scan(changes, ["campus"], ["half_hour"], time_block("half_hour", SCAN_SECONDS), scans).select(
        "campus", "half_hour", "n_garages", "n_current", "capacity", "free_spots")


def garage_closure_plan(readings: DataFrame, facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """Cars that the other on-campus garages could not take if one of them were closed, per weekday and half hour.

    A garage's cars are its capacity less its free spots, and the others' free spots are the campus's
    less its own. The difference is its capacity less the free spots of the whole campus, so one level per campus
    and half hour serves all of its garages."""
    steps = free_spot_steps(readings, facilities, sites).join(on_campus_garages(facilities).withColumn("mapped", F.lit(True)), "name", "left")
    freed = F.when(F.col("mapped"), F.col("free") - F.coalesce("prev_free", F.lit(0))).otherwise(0)
    changes = steps.groupBy("campus", "half_hour").agg(F.sum(freed).alias("freed"))
    levels = keyed_scan(changes, ["campus"], ["half_hour"], time_block("half_hour", SCAN_SECONDS), [Scan("free", "sum", F.col("freed"), inclusive=True)])
    opened = steps.filter("mapped AND NOT prev__exists").select("name", "campus", "capacity", F.col("half_hour").alias("since"))
    stranded = levels.join(opened, "campus").filter("half_hour >= since").withColumn("stranded", F.greatest(F.lit(0), F.col("capacity") - F.col("free")))
    return stranded.groupBy("name", "campus", weekday_name(F.col("half_hour")).alias("weekday"), F.date_format("half_hour", "HH:mm").alias("slot")).agg(
        F.count("*").alias("n_half_hours"), F.count_if(F.col("stranded") > 0).alias("n_short"), F.avg("stranded").alias("avg_stranded"),
        F.max("stranded").cast("bigint").alias("max_stranded")).select(
        "name", "weekday", F.col("slot").alias("half_hour"), "campus", "n_half_hours", "n_short", "avg_stranded", "max_stranded")


def occupancy_heatmap(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean fullness of every garage per weekday and half hour, ranked from the fullest among the garages of its campus."""
    typical = readings.groupBy(F.rtrim("name").alias("name"), weekday_name(F.col("time")).alias("weekday"),
                               F.date_format(half_hour(F.col("time")), "HH:mm").alias("half_hour")).agg(
        F.count("*").alias("n_readings"), F.avg("fullness").alias("avg_fullness"))
    # One row per garage of a campus meets in a window, however long the history is.
    peers = Window.partitionBy("campus", "weekday", "half_hour").orderBy(F.desc("avg_fullness"))
    placed = typical.join(site_campuses(sites, "garage"), "name", "left")
    ranked = placed.filter("campus IS NOT NULL").withColumn("campus_rank", F.rank().over(peers))
    return ranked.unionByName(placed.filter("campus IS NULL"), allowMissingColumns=True).select(
        "name", "weekday", "half_hour", "campus", "n_readings", "avg_fullness", "campus_rank")


def shuttle_when_full(readings: DataFrame, facilities: DataFrame, sites: DataFrame, events: DataFrame, crowded_above: int = CROWDED_ABOVE) -> DataFrame:
    """Logged waits of ``events(stop_name, time_to_departure, updated_at)`` in the half hours in which every reporting
    on-campus garage of a campus ended crowded. Full half hours without events stay."""
    last = last_per_half_hour(readings).join(on_campus_garages(facilities), "name").join(site_campuses(sites, "garage"), "name")
    full = last.groupBy("campus", "half_hour").agg(F.count("*").alias("n_garages"), F.min("fullness").alias("least")).filter(F.col("least") > crowded_above)
    wait = F.col("time_to_departure")
    waits = (events.withColumn("name", F.rtrim("stop_name")).join(site_campuses(sites, "stop"), "name")
             .groupBy("campus", half_hour(F.col("updated_at")).alias("half_hour"))
             .agg(F.count("*").alias("n_events"), F.count_if(wait == -1).alias("n_unavailable"), F.avg(F.when(wait != -1, wait)).alias("avg_wait")))
    return full.join(waits, ["campus", "half_hour"], "left").select(
        "campus", "half_hour", "n_garages", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_events", "n_unavailable")], "avg_wait")


def unusual_days(readings: DataFrame) -> DataFrame:
    """How full each garage was on each day, next to the same half hours of the same weekday on all earlier dates."""
    start = half_hour(F.col("time"))
    daily = readings.groupBy(F.rtrim("name").alias("name"), F.to_date(start).alias("date"), F.date_format(start, "HH:mm").alias("slot")).agg(
        F.count("fullness").alias("n"), F.sum("fullness").alias("total"))
    # A window holds one row per week of the history.
    earlier = Window.partitionBy("name", "slot", F.dayofweek("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("name", "date", (F.col("total") / F.col("n")).alias("actual"), (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("expected"))
    return known.filter("expected IS NOT NULL").groupBy("name", "date").agg(
        F.count("*").alias("n_half_hours"), F.avg("actual").alias("avg_actual"), F.avg("expected").alias("avg_expected"))


def scheduled_classes(profiles: DataFrame) -> DataFrame:
    """Classes in the plain ``profiles(username_hashed, schedule)``: one row per line and weekday, with
    course, start ('HH:mm:ss') and location. Lines that do not read like a class are passed over."""
    lines = profiles.select("username_hashed", F.posexplode(F.split("schedule", "\n", -1)).alias("at", "text"))
    part = lambda n: F.regexp_extract("text", CLASS_LINE, n)
    names = F.create_map(*[F.lit(x) for day in WEEKDAYS for x in (day[:2], day)])
    days = F.array_distinct(F.regexp_extract_all(part(2), F.lit("[A-Z][a-z]"), F.lit(0)))
    clock = F.split(F.regexp_replace(part(3), "[AP]M", ""), ":")
    hour = F.get(clock, 0).cast("int") % 12 + F.when(part(3).endswith("PM"), 12).otherwise(0)
    return lines.filter(F.col("text").rlike(CLASS_LINE)).select(
        "username_hashed", (F.col("at") + 1).cast("int").alias("line"), part(1).alias("course"),
        F.format_string("%02d:%s:00", hour, F.get(clock, 1)).alias("start"), part(4).alias("location"),
        F.explode(F.transform(days, lambda d: names[d])).alias("weekday"))


def longest_prefixes(locations: DataFrame, places: DataFrame) -> DataFrame:
    """The longest place name that each distinct ``location`` starts with (then the first by ord).

    A location is looked up under its own beginnings, of the lengths that place names have."""
    named = places.groupBy(F.col("name").alias("place")).agg(F.min("ord").alias("ord"))
    lengths = named.select(F.collect_set(F.char_length("place"))).scalar()
    starts = locations.select("location").distinct().withColumn("length", F.explode(lengths))
    found = starts.withColumn("place", F.substring("location", F.lit(1), F.col("length"))).join(named, "place")
    return found.groupBy("location").agg(F.max_by("place", F.struct(F.char_length("place"), -F.col("ord"))).alias("place"))


def class_parking_plan(profiles: DataFrame, places: DataFrame, facilities: DataFrame, readings: DataFrame,
                       crowded_above: int = CROWDED_ABOVE) -> DataFrame:
    """For each scheduled class and weekday, the garage nearest to its place that is usually not
    crowded when the class starts.

    Garages at one grid point are equally far from everything, so only the first of them in facility
    order is compared, once per distinct place, weekday and start."""
    classes = scheduled_classes(profiles)
    classes = classes.join(longest_prefixes(classes, places), "location", "left")
    slots = classes.filter("place IS NOT NULL").select("place", "weekday", "start").distinct()
    usual = weekday_answers(slots.select(F.col("weekday").alias("day"), F.col("start").alias("time")), readings)
    fx, fy = grid_xy(F.col("cell"), F.col("quadrant"))
    mapped = facilities.filter("cell IS NOT NULL").select(F.col("garage_name").alias("name"), "ord", fx.alias("fx"), fy.alias("fy"))
    open_garages = usual.filter(F.col("value") <= crowded_above).join(mapped, "name")
    per_point = open_garages.groupBy(F.col("day").alias("weekday"), F.col("time").alias("start"), "fx", "fy").agg(
        F.min(F.struct("ord", "name", "value")).alias("garage"))
    px, py = grid_xy(F.col("cell"), F.col("quadrant"))
    # Places that share a name stand where the first of them does.
    where = places.groupBy(F.col("name").alias("place")).agg(F.min_by(F.struct(px.alias("px"), py.alias("py")), "ord").alias("at"))
    apart = F.pow(F.col("at.px") - F.col("fx"), 2) + F.pow(F.col("at.py") - F.col("fy"), 2)
    nearest = slots.join(where, "place").join(per_point, ["weekday", "start"]).groupBy("place", "weekday", "start").agg(
        F.min(F.struct(apart.alias("apart"), "garage")).alias("best"))
    return classes.join(nearest, ["place", "weekday", "start"], "left").select(
        "username_hashed", "line", "weekday", "course", "start", "place", F.col("best.garage.name").alias("garage_name"),
        F.col("best.garage.value").cast("int").alias("expected_fullness"))
