"""The best bar of every minute out of several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.resolution import bucket_start
from barwright.schemas import MEASURES, PRICES


def best_bars(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per instrument and minute of any source: the whole bar of the best source that has a usable one.

    ``sources`` are named from best to worst.  A bar is usable if no measure is
    missing or NaN and its prices are above 0.  ``usable`` is false where no source has such a
    bar; the row then tells only which minute is lost.  If a source has several usable
    bars in a minute, the earliest counts, then the one with the greatest values
    of the optional column ``preference``.
    """
    parts = []
    for rank, (name, bars) in enumerate(sources.items()):
        preference = F.col("preference") if "preference" in bars.columns else F.lit(None)
        parts.append(bars.select("instrument", "epoch", *MEASURES, preference.cast("struct<line_no:bigint,file_name:string>").alias("preference"),
                                 F.lit(rank).alias("rank"), F.lit(name).alias("origin")))
    sound = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in MEASURES] + [F.col(c) > 0 for c in PRICES]
    usable = reduce(lambda a, b: a & b, sound)
    rows = (reduce(DataFrame.unionByName, parts).where("instrument IS NOT NULL AND epoch IS NOT NULL")
            .withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("minute", bucket_start(F.col("epoch"), 60)))
    order = [F.desc("usable"), F.asc("rank"), F.asc("epoch"), F.desc_nulls_last("preference"), *[F.desc(c) for c in MEASURES]]
    best = rows.withColumn("_r", F.row_number().over(Window.partitionBy("instrument", "minute").orderBy(*order))).where("_r = 1")
    return best.select("instrument", F.col("minute").alias("epoch"), *MEASURES, "origin", "usable")
