"""Merging time periods and finding what they leave uncovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered(periods: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """(``key``, gap_start, gap_end): the stretches between a key's periods that none of them covers.

    Periods (TIMESTAMPs, both ends included) may overlap, touch, contain each other or repeat;
    one without a start or end, or that ends before it starts, covers nothing. Time before the first and
    after the last covered instant is no gap.

    A gap lies before a period that starts after everything earlier has ended. Periods are
    ordered within the day they start in, and the latest end of all earlier days is carried over from one row
    for each day, so a busy key is not ordered in one task.
    """
    rows = periods.where(F.col(start) <= F.col(end)).groupBy(key, F.col(start).alias("_start")).agg(F.max(end).alias("_end"))
    rows = rows.withColumn("_day", F.floor(F.unix_seconds("_start") / 86_400))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.max("_end").alias("_last")).withColumn("_carried", F.max("_last").over(earlier))
    before = Window.partitionBy(key, "_day").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.max("_end").over(before)).join(days.drop("_last"), [key, "_day"])
    rows = rows.withColumn("gap_start", F.greatest("_before", "_carried"))
    return rows.where(F.col("gap_start") < F.col("_start")).select(key, "gap_start", F.col("_start").alias("gap_end"))


def count_within(gaps: DataFrame, instants: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``gaps`` with ``name``, how many of a key's ``instants`` lie strictly inside each.

    Both sides meet by key and day: a gap appears once for each day it touches. As gaps of
    one key do not overlap, those are no more than the days of the calendar and the gaps together.
    """
    days = F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))
    spread = gaps.withColumn("_day", F.explode(days))
    found = instants.select(key, F.col(at).alias("_at"), F.to_date(at).alias("_day"))
    found = found.groupBy(key, "_day", "_at").agg(F.count("*").alias("_n")).join(spread, [key, "_day"])
    found = found.where((F.col("_at") > F.col("gap_start")) & (F.col("_at") < F.col("gap_end")))
    counts = found.groupBy(key, "gap_start", "gap_end").agg(F.sum("_n").alias(name))
    return gaps.join(counts, [key, "gap_start", "gap_end"], "left").fillna(0, [name])
