"""Runs of empty buckets, told apart by the trading calendar of the instrument's venue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.resolution import epoch_micros, seconds_of

# 1970-01-05 was a Monday.
_MONDAY_MICROS = 4 * 86_400_000_000


def weekly_open_buckets(sessions: DataFrame, resolution: str) -> DataFrame:
    """Per venue, the buckets of a week (from 0, Monday midnight) that hold an open minute.

    Sessions may repeat or overlap.  A venue all of whose sessions are empty has an empty list.
    """
    seconds = seconds_of(resolution)
    per_day = 86400 // seconds
    first = F.floor(F.col("open_minute") * 60 / seconds)
    last = F.floor((F.col("close_minute") * 60 - 1) / seconds)
    buckets = F.when(F.col("close_minute") > F.col("open_minute"),
                     F.transform(F.sequence(first, last), lambda b: (F.col("weekday") - 1) * per_day + b))
    return sessions.select("venue_id", F.explode_outer(buckets).alias("bucket")).groupBy("venue_id").agg(
        F.collect_set("bucket").alias("open"))


def classify_gap_runs(runs: DataFrame, instruments: DataFrame, sessions: DataFrame, resolution: str) -> DataFrame:
    """Adds ``open_buckets`` and ``class`` to runs of empty buckets.

    ``open_buckets`` counts the run's buckets in which the venue was open for a
    minute or more.  With any, the run is an ``outage``; else a ``weekend`` if it
    touches a weekday on which the venue never opens, else a ``daily_break``.
    Both are NULL for instruments without a listed venue or calendar.
    """
    per_day = 86400 // seconds_of(resolution)
    week = 7 * per_day
    calendar = instruments.select(F.col("instrument_id").alias("instrument"), "venue_id").join(
        weekly_open_buckets(sessions, resolution), "venue_id").drop("venue_id")
    step = F.lit(seconds_of(resolution) * 1_000_000)
    rows = runs.join(calendar, "instrument", "left").withColumn(
        "_first", F.pmod(F.floor((epoch_micros(F.col("gap_start")) - _MONDAY_MICROS) / step), F.lit(week)))
    # Whole weeks, and what is left of the run after them.
    part = F.size(F.filter("open", lambda b: F.pmod(b - F.col("_first"), F.lit(week)) < F.col("buckets") % week))
    open_buckets = F.floor(F.col("buckets") / week) * F.size("open") + part
    day = F.floor(F.col("_first") / per_day)
    days = F.transform(F.sequence(day, F.least(day + 6, F.floor((F.col("_first") + F.col("buckets") - 1) / per_day))), lambda d: d % 7)
    open_days = F.transform("open", lambda b: F.floor(b / per_day))
    kind = (F.when(F.col("open_buckets") > 0, "outage")
            .when(F.size(F.array_except(days, open_days)) > 0, "weekend").otherwise("daily_break"))
    return (rows.withColumn("open_buckets", F.when(F.col("open").isNotNull(), open_buckets).cast("bigint"))
            .withColumn("class", F.when(F.col("open").isNotNull(), kind)).drop("_first", "open"))
