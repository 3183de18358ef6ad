"""Summaries of incidents for a reader: the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_report(incidents: DataFrame) -> DataFrame:
    """Incidents of each month by district and type with all subtotals, beside those of the month before.

    Columns: month (its first day), scope (all, district, type or district_type), district and primary_type
    (0 and "" where the scope does not group by them), incidents, arrests, domestic and previous_incidents.
    Incidents without a district count in the scopes all and type only. Incidents are counted once, by all three
    keys; subtotals and the comparison are made from these counts.
    """
    month = F.trunc("occurred_at", "month").alias("month")
    counts = incidents.groupBy(month, "district", "primary_type").agg(
        F.count("*").alias("incidents"), F.count_if("arrest").alias("arrests"), F.count_if("domestic").alias("domestic")
    )
    group = lambda scope, district, kind: F.struct(F.lit(scope).alias("scope"), district.alias("district"), kind.alias("primary_type"))
    district, kind, any_district, any_kind = F.col("district"), F.col("primary_type"), F.lit(0), F.lit("")
    wide = F.array(group("all", any_district, any_kind), group("type", any_district, kind))
    narrow = F.array(group("district", district, any_kind), group("district_type", district, kind))
    scopes = F.explode(F.when(district.isNull(), wide).otherwise(F.concat(wide, narrow))).alias("group")
    numbers = ("incidents", "arrests", "domestic")
    # Each count stands in its own month, and as the previous one in the month after.
    own = F.struct("month", *numbers, F.lit(0).cast("long").alias("previous_incidents"))
    none = [F.lit(0).cast("long").alias(name) for name in numbers]
    after = F.struct(F.add_months("month", 1).alias("month"), *none, F.col("incidents").alias("previous_incidents"))
    spread = counts.select(scopes, F.array(own, after).alias("months")).select("group.*", F.inline("months"))
    totals = spread.groupBy("month", "scope", "district", "primary_type").agg(
        *(F.sum(name).alias(name) for name in (*numbers, "previous_incidents"))
    )
    return totals.where(F.col("incidents") > 0)
