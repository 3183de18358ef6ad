"""Alerts on series of incidents: merged bursts, days far above a district's usual level, and near repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .windows import anomalies, daily_totals

BASELINE_DAYS = 28
SPREADS = 3

REPEAT_DISTANCE = 660  # in the unit of the coordinates
REPEAT_DAYS = 14


def incident_bursts(incidents: DataFrame) -> DataFrame:
    """Anomaly windows of one type and district that overlap or touch, merged into one row per burst.

    Columns: primary_type, district, burst_start, burst_end, windows (how many
    were merged), peak_crimes (the largest count of one of them), total_crimes
    (each incident once), first_at, last_at. Incidents are counted per half hour
    first; a burst covers whole half hours, so they meet on equal keys.
    """
    in_order = Window.partitionBy("primary_type", "district").orderBy("window_start")
    begins = F.coalesce(F.col("window_start") > F.lag("window_end").over(in_order), F.lit(True)).cast("int")
    numbered = anomalies(incidents).withColumn("begins", begins).withColumn("burst", F.sum("begins").over(in_order))
    bursts = numbered.groupBy("primary_type", "district", "burst").agg(
        F.min("window_start").alias("burst_start"),
        F.max("window_end").alias("burst_end"),
        F.count("*").cast("int").alias("windows"),
        F.max("total_crimes").cast("int").alias("peak_crimes"),
    )
    half_hours = F.expr("sequence(burst_start, burst_end - INTERVAL 30 MINUTES, INTERVAL 30 MINUTES)")
    spans = bursts.withColumn("half_hour", F.explode(half_hours))
    counted = incidents.groupBy(
        F.col("primary_type").alias("of_type"),
        F.col("district").alias("of_district"),
        F.window("occurred_at", "30 minutes")["start"].alias("at"),
    ).agg(F.count("*").alias("n"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
    same = F.col("primary_type").eqNullSafe(F.col("of_type")) & (F.col("district") == F.col("of_district")) & (F.col("half_hour") == F.col("at"))
    return (
        spans.join(counted, same)
        .groupBy("primary_type", "district", "burst_start", "burst_end", "windows", "peak_crimes")
        .agg(F.sum("n").cast("int").alias("total_crimes"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def unusual_district_days(incidents: DataFrame) -> DataFrame:
    """Days on which a district has far more incidents than on its own 28 days before.

    Columns: district, window_start, total_crimes, expected (the mean of those
    days; a day without incidents counts as 0) and spread (their standard
    deviation). A day is unusual above expected + 3 * spread. Days whose 28 days
    reach back before the first incident of all are left out.

    The first day is taken from the daily totals, one row per district and day, so that incidents are read once.
    """
    daily = daily_totals(incidents)
    day = F.unix_date(F.to_date("window_start"))
    before = Window.partitionBy("district").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    total = F.col("total_crimes").cast("long")
    sums = daily.withColumn("day", day).withColumns({
        "sum": F.coalesce(F.sum(total).over(before), F.lit(0)),
        "squares": F.coalesce(F.sum(total * total).over(before), F.lit(0)),
        "first_day": F.min("day").over(Window.partitionBy()),
    })
    spread = F.sqrt(BASELINE_DAYS * F.col("squares") - F.col("sum") * F.col("sum")) / BASELINE_DAYS
    judged = sums.where(F.col("day") >= F.col("first_day") + BASELINE_DAYS).select(
        "district", "window_start", F.col("total_crimes").cast("int").alias("total_crimes"), (F.col("sum") / BASELINE_DAYS).alias("expected"), spread.alias("spread")
    )
    return judged.where(F.col("total_crimes") > F.col("expected") + SPREADS * F.col("spread"))


def near_repeats(incidents: DataFrame, distance: int = REPEAT_DISTANCE, days: int = REPEAT_DAYS) -> DataFrame:
    """Incidents that follow others of their type close by, whatever the district.

    One row for each incident with at least one of its primary_type before it, by more than 0 seconds and
    at most ``days`` days, and at most ``distance`` away in a straight line: id, primary_type, occurred_at,
    preceding (how many there are) and last_before (the latest of them). Incidents without coordinates, or
    with a 0 for unknown, take no part. Incidents must be unique by id.

    Incidents meet on cells twice as wide as the distance and spans as long as the days. Those of one moment and
    place are counted before they are spread over the cells and spans that they can reach. Spark's size estimates
    leave out this spreading, so the join is told to sort and merge: a broadcast would pass all of it through the driver.
    """
    length = days * 86_400_000_000
    cell = lambda at: F.floor(at / (2 * distance))
    span = lambda at: F.floor(at / length)
    reached = lambda place, first, last: F.explode(F.sequence(place(first), place(last)))
    placed = incidents.where("x_coordinate <> 0 AND y_coordinate <> 0").select(
        "id", "primary_type", "occurred_at", F.col("x_coordinate").cast("long").alias("x"), F.col("y_coordinate").cast("long").alias("y")
    )
    before = F.unix_micros("before")
    earlier = (
        placed.groupBy("primary_type", F.col("occurred_at").alias("before"), F.col("x").alias("near_x"), F.col("y").alias("near_y"))
        .agg(F.count("*").alias("n"))
        .withColumn("cell_x", reached(cell, F.col("near_x") - distance, F.col("near_x") + distance))
        .withColumn("cell_y", reached(cell, F.col("near_y") - distance, F.col("near_y") + distance))
        .withColumn("span", reached(span, before, before + length))
    )
    later = placed.withColumns({"cell_x": cell(F.col("x")), "cell_y": cell(F.col("y")), "span": span(F.unix_micros("occurred_at"))})
    in_time = (F.col("before") < F.col("occurred_at")) & (F.unix_micros("occurred_at") - before <= length)
    across, along = F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y")
    return (
        later.join(earlier.hint("merge"), ["primary_type", "cell_x", "cell_y", "span"])
        .where(in_time & (across * across + along * along <= distance * distance))
        .groupBy("id", "primary_type", "occurred_at")
        .agg(F.sum("n").alias("preceding"), F.max("before").alias("last_before"))
    )
