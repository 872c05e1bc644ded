"""How far a changed bar reaches into a series' fractional differences.

Empty prices are filled with the last one seen, and a difference weighs the latest K buckets.  So a changed
bucket alters filled prices until each price is seen again, and differences up to K - 1 buckets after that.
Only these ranges need computing and writing; all other differences stay as they are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.resolution import seconds_of
from barwright.operators import resample as rs
from barwright.operators.fracdiff import frac_diff, frac_diff_weights
from barwright.schemas import MEASURES, PRICES
from barwright.session import join_spread


def _neighbours(bars: DataFrame) -> DataFrame:
    """Each bar's ``before`` (the bar before it) and ``settled`` (the first later bar by which all prices were seen again).

    Looked up within months, and over months by what each one begins and ends with.
    """
    rows = bars.select("instrument", "epoch", *PRICES, F.trunc("epoch", "MM").alias("_month"))
    seen = {c: F.when(F.col(c).isNotNull(), F.col("epoch")) for c in PRICES}
    months = rows.groupBy("instrument", "_month").agg(F.max("epoch").alias("_end"), *[F.min(v).alias(f"_first_{c}") for c, v in seen.items()])
    backwards = Window.partitionBy("instrument").orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("instrument", "_month", F.lag("_end").over(Window.partitionBy("instrument").orderBy("_month")).alias("_end"),
                           *[F.last(f"_first_{c}", True).over(backwards).alias(f"_later_{c}") for c in PRICES])
    month = Window.partitionBy("instrument", "_month")
    later = month.orderBy(F.desc("epoch")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("instrument", "_month", "epoch", F.lag("epoch").over(month.orderBy("epoch")).alias("_lag"),
                       *[F.last(v, True).over(later).alias(f"_next_{c}") for c, v in seen.items()]).join(months, ["instrument", "_month"])
    again = [F.coalesce(f"_next_{c}", f"_later_{c}") for c in PRICES]
    never = reduce(Column.__or__, [a.isNull() for a in again])
    return rows.select("instrument", "epoch", F.coalesce("_lag", "_end").alias("before"), F.when(~never, F.greatest(*again)).alias("settled"))


def changed_ranges(bars: DataFrame, touched: DataFrame, resolution: str, weights: int) -> DataFrame:
    """The ranges of differences, ``since`` and ``until`` inclusive, that the ``touched`` buckets alter.

    ``bars`` are the series' observed buckets after the change, the touched
    ones among them.  Ranges of an instrument do not overlap.  ``until`` is NULL where no later bar ends the effect.
    """
    seconds = seconds_of(resolution)
    # Buckets between the last bar and a new one are new too.
    since = F.coalesce(F.timestamp_add("SECOND", F.lit(seconds), F.col("before")), F.col("epoch"))
    until = F.timestamp_add("SECOND", F.lit((weights - 2) * seconds), F.col("settled"))
    far = F.lit("9999-12-31").cast("timestamp_ntz")
    ranges = _neighbours(bars).join(touched.select("instrument", "epoch").distinct(), ["instrument", "epoch"], "left_semi").select(
        "instrument", since.alias("since"), F.coalesce(until, far).alias("until"))
    ordered = Window.partitionBy("instrument").orderBy("since", "until")
    reached = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(reached.isNull() | (F.col("since") > reached), 1).otherwise(0)
    number = F.sum("_fresh").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    merged = ranges.withColumn("_fresh", fresh).withColumn("part", number).groupBy("instrument", "part").agg(
        F.min("since").alias("since"), F.max("until").alias("until"))
    return merged.withColumn("until", F.when(F.col("until") < far, F.col("until")))


def _within(ranges_columns: tuple[str, str] = ("since", "until")) -> Column:
    since, until = map(F.col, ranges_columns)
    return (since.isNull() | (F.col("epoch") >= since)) & (until.isNull() | (F.col("epoch") <= until))


def differences_in(bars: DataFrame, ranges: DataFrame, resolution: str, d: float, thresh: float) -> DataFrame:
    """The fractional differences of ``bars`` within ``ranges``, from no more bars than these need."""
    needed = F.timestamp_add("SECOND", F.lit(-(len(frac_diff_weights(d, thresh)) - 1) * seconds_of(resolution)), F.col("since"))
    near = join_spread(bars.drop("resolution"), ranges.withColumn("_needed", needed), ["instrument"], "epoch")
    # Where all prices were last seen before the first weighed bucket, and the first bar behind the range.
    last_seen = [F.max(F.when(F.col(c).isNotNull() & (F.col("epoch") <= F.col("_needed")), F.col("epoch"))) for c in PRICES]
    unseen = reduce(Column.__or__, [s.isNull() for s in last_seen])
    slices = near.groupBy("instrument", "part").agg(F.when(~unseen, F.least(*last_seen)).alias("_from"),
                                                    F.min(F.when(F.col("epoch") >= F.col("until"), F.col("epoch"))).alias("_to"))
    cut = join_spread(bars.drop("resolution"), slices, ["instrument"], "epoch").where(_within(("_from", "_to")))
    dense = rs.dense(cut.select("instrument", "part", "epoch", *MEASURES), resolution, ("instrument", "part"))
    found = frac_diff(dense, d, thresh, keys=("instrument", "part", "resolution"))
    return join_spread(found, ranges, ["instrument", "part"], "epoch").where(_within()).drop("part", "since", "until")


def rows_in(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``rows`` that lie in a range of their instrument."""
    return join_spread(rows, ranges, ["instrument"], "epoch").where(_within()).select(*rows.columns)
