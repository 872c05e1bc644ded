"""Stretches in which a perpetual trades far from its spot, trade by trade.

Trades are worked on by pair and hour, so that no pair has to fit into one
task.  A spot price counts for a minute, so an hour needs only the last
minute of spot trades before it; and only the first and last run of an hour can
go on in another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.resolution import epoch_micros
from barwright.session import join_spread

PAIR = ["spot_instrument", "futures_instrument"]
_HOUR = 3_600_000_000
_VALID = 60_000_000  # how long a spot price counts, in microseconds


def trade_premiums(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every perpetual trade of each pair with its premium in percent of the last spot price.

    The premium is NULL if the last spot trade is more than a minute older or its
    price is not above 0.
    """
    few = pairs.select(*PAIR).distinct()
    rows = trades.where("ts IS NOT NULL").select("instrument", "trade_id", "ts", "price", "size", epoch_micros(F.col("ts")).alias("at"))

    def leg(column: str) -> DataFrame:
        return join_spread(rows.withColumnRenamed("instrument", column), few, [column], "trade_id")

    hour = F.floor(F.col("at") / _HOUR)
    # Spot trades near the end of an hour count in the next one too.
    spot = leg("spot_instrument").withColumn("hour", F.explode(F.array_distinct(F.array(hour, F.floor((F.col("at") + _VALID) / _HOUR)))))
    both = spot.withColumn("leg", F.lit(0)).unionByName(leg("futures_instrument").withColumn("hour", hour).withColumn("leg", F.lit(1)))
    before = Window.partitionBy(*PAIR, "hour").orderBy("at", "leg", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("leg") == 0, F.struct("at", "price")), ignorenulls=True).over(before)
    counts = (F.col("at") - F.col("last.at") <= _VALID) & (F.col("last.price") > 0)
    premium = F.when(counts, (F.col("price") - F.col("last.price")) / F.col("last.price") * 100)
    return both.withColumn("last", last).where("leg = 1").select(
        *PAIR, "hour", "trade_id", "ts", "size", F.when(~F.isnan(premium), premium).alias("premium"))


def arbitrage_windows(premiums: DataFrame, least: float) -> DataFrame:
    """Longest runs of consecutive trades with premiums of ``least`` or more (premium), or -``least`` or less (discount).

    Per run: first_trade_id, start_ts, end_ts, side, trades, volume (summed size)
    and peak, the premium farthest from 0.
    """
    side = F.when(F.col("premium") >= least, "premium").when(F.col("premium") <= -least, "discount").otherwise("none")
    in_hour = Window.partitionBy(*PAIR, "hour").orderBy("ts", "trade_id")
    rows = premiums.withColumn("side", side).withColumn("turn", (F.col("side") != F.lag("side", 1, "").over(in_hour)).cast("long"))
    rows = rows.withColumn("run", F.sum("turn").over(in_hour)).withColumn("first", F.struct("ts", "trade_id"))

    def summed(df: DataFrame, keys: list[str], trades, volume: str, peak: str) -> DataFrame:
        return df.groupBy(*PAIR, "side", *keys).agg(
            F.min("first").alias("first"), F.max("end_ts").alias("end_ts"), trades.alias("trades"), F.sum(volume).alias("volume"),
            F.max_by(peak, F.abs(peak)).alias("peak"))

    runs = summed(rows.withColumn("end_ts", F.col("ts")), ["hour", "run"], F.count("*"), "size", "premium")
    runs = runs.withColumn("last_run", F.max("run").over(Window.partitionBy(*PAIR, "hour"))).checkpoint()
    edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    # At most two runs an hour are at an edge.  Runs of the same hour never belong together.
    by_time = Window.partitionBy(*PAIR).orderBy("hour", "run")
    begins = (F.col("side") != F.lag("side", 1, "").over(by_time)) | (F.col("hour") == F.lag("hour", 1, -1).over(by_time))
    edges = runs.where(edge).withColumn("begins", begins.cast("long")).withColumn("window", F.sum("begins").over(by_time))
    joined = summed(edges, ["window"], F.sum("trades"), "volume", "peak").drop("window")
    return joined.unionByName(runs.where(~edge).select(*joined.columns)).where("side <> 'none'").select(
        *PAIR, F.col("first.trade_id").alias("first_trade_id"), F.col("first.ts").alias("start_ts"), "end_ts", "side", "trades", "volume", "peak")
