"""Unit-root tests of differenced series, to choose the lowest order that makes prices stationary.

The regression of each series comes from its variances and covariances, which
Spark aggregates without gathering the series.  The windows hold one series at
its resolution, whose length grows with its time span, not with its trading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRITICAL_5_PERCENT = -2.86
LEAST_ROWS = 30


def order_search(differenced: DataFrame, dense: DataFrame) -> DataFrame:
    """Test every differenced close series, and mark each instrument's lowest stationary order.

    ``adf_stat`` is the augmented Dickey-Fuller statistic with a constant and one
    lagged difference; ``correlation`` compares the series with the forward-filled
    close of ``dense``.  Both are NULL for series that are constant or have fewer
    than 30 rows.
    """
    series = ["instrument", "resolution"]
    in_time = Window.partitionBy(*series).orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    closes = dense.select(*series, "epoch", F.last("close", ignorenulls=True).over(in_time).alias("x"))
    w = Window.partitionBy(*series, "fdim").orderBy("epoch")
    rows = differenced.select(*series, "fdim", "epoch", F.col("close").alias("y")).join(closes, [*series, "epoch"], "left")
    rows = rows.withColumns({"level": F.lag("y").over(w), "_earlier": F.lag("y", 2).over(w)})
    complete = F.col("_earlier").isNotNull()
    rows = rows.withColumns({"change": F.when(complete, F.col("y") - F.col("level")), "lagged": F.when(complete, F.col("level") - F.col("_earlier")),
                             "level": F.when(complete, F.col("level"))})
    sums = rows.groupBy(*series, "fdim").agg(
        F.count("*").alias("rows"), F.count("change").alias("n"), F.covar_pop("y", "x").alias("yx"), (F.stddev_pop("y") * F.stddev_pop("x")).alias("spread"),
        ((F.min("y") == F.max("y")) | (F.min("x") == F.max("x"))).alias("constant"),
        F.var_pop("level").alias("uu"), F.var_pop("lagged").alias("vv"), F.var_pop("change").alias("zz"),
        F.covar_pop("level", "lagged").alias("uv"), F.covar_pop("level", "change").alias("uz"), F.covar_pop("lagged", "change").alias("vz"))
    det = F.expr("uu * vv - uv * uv")
    sums = sums.withColumn("b", F.try_divide(F.expr("vv * uz - uv * vz"), det)).withColumn("c", F.try_divide(F.expr("uu * vz - uv * uz"), det))
    error = F.sqrt(F.try_divide(F.expr("zz - b * uz - c * vz"), F.col("n") - 3) * F.try_divide(F.col("vv"), det))
    usable = (F.col("rows") >= LEAST_ROWS) & ~F.coalesce("constant", F.lit(True))
    stat = F.when(usable, F.nanvl(F.try_divide("b", error), F.lit(None).cast("double")))
    tested = sums.select(*series, "fdim", "rows", F.when(usable, F.try_divide("yx", "spread")).alias("correlation"), stat.alias("adf_stat"))
    tested = tested.withColumn("stationary", F.coalesce(F.col("adf_stat") < CRITICAL_5_PERCENT, F.lit(False)))
    lowest = F.min(F.when(F.col("stationary"), F.col("fdim"))).over(Window.partitionBy(*series))
    return tested.withColumn("chosen", F.coalesce(F.col("fdim") == lowest, F.lit(False)))
