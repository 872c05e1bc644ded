"""Volume bars: buckets that close when cumulative volume crosses a multiple of a threshold.

Every input row (a one-minute bar or a trade) stays whole.  ``c`` is the
cumulative volume of the series before a row; the row's bucket for a
setting is ``floor(c / threshold)``.  A bucket is labelled by its last row's
epoch; the last bucket ``b`` of a series is withheld unless the volume of the
series has reached ``(b + 1) * threshold``, since an insert-only store would
otherwise freeze a partial bar.

Scale: the running sum is computed per day for bars and per hour for trades (a window over one series-day or hour)
plus an offset from a window over those totals, so a hot instrument is
never ranked in one task.  Cumulative volume is summed as DECIMAL(38,12),
which is exact and independent of summation order, so bucket edges do not
move with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.schemas import VOLUME_BARS
from barwright.session import join_spread

EXACT = "decimal(38,12)"


def tick_rule_buy(close: Column, prev_close: Column, volume: Column) -> Column:
    """Buy volume by the tick rule: all of it on an up-tick, none on a down-tick, half otherwise."""
    return F.when(close > prev_close, volume).when(close < prev_close, F.lit(0.0)).otherwise(volume / 2)


def with_running_volume(rows: DataFrame, order: list[str], keys: tuple[str, ...] = ("instrument",),
                        prev_cols: tuple[str, ...] = (), chunk: str = "day") -> DataFrame:
    """Adds ``_c`` (exact cumulative volume before the row) and ``prev_<col>`` for ``prev_cols``.

    ``rows`` has ``epoch`` (used for the time split), the ``order`` columns
    and ``volume`` (NULL counts as 0).  ``chunk`` is the time unit the running
    sum is split by (``day`` or ``hour``): one window task holds at most one
    series for one such unit.
    """
    keys = list(keys)
    r = rows.withColumn("_day", F.date_trunc(chunk, F.col("epoch"))).withColumn("_v", F.coalesce(F.col("volume"), F.lit(0.0)).cast(EXACT))
    ordering = F.struct(*[F.col(c) for c in order])
    days = r.groupBy(*keys, "_day").agg(
        F.sum("_v").alias("_dv"),
        *[F.max_by(F.col(p), ordering).alias(f"_last_{p}") for p in prev_cols],
    )
    wd = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(
        *keys, "_day",
        F.coalesce(F.sum("_dv").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(EXACT)).alias("_off"),
        *[F.lag(f"_last_{p}").over(wd).alias(f"_carry_{p}") for p in prev_cols],
    )
    w = Window.partitionBy(*keys, "_day").orderBy(*order)
    running = F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = r.join(days, [*keys, "_day"]).withColumn(
        "_c", (F.col("_off") + F.coalesce(running, F.lit(0).cast(EXACT))).cast(EXACT))
    for p in prev_cols:
        first = F.row_number().over(w) == 1
        out = out.withColumn(f"prev_{p}", F.when(first, F.col(f"_carry_{p}")).otherwise(F.lag(p).over(w)))
    return out.drop("_day", "_off", *[f"_carry_{p}" for p in prev_cols])


def settings_array(settings: DataFrame) -> Column:
    """The (vpin_id, threshold) settings, a fixed small dimension, as a literal array for a per-row explode."""
    rows = settings.select("vpin_id", "threshold").collect()
    return F.array(*[F.struct(F.lit(int(r["vpin_id"])).cast("bigint").alias("vpin"),
                              F.lit(float(r["threshold"])).alias("threshold")) for r in rows])


def bucket(rows: DataFrame, settings: DataFrame, keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Aggregate rows carrying ``_c`` and ``buy_volume``/``sell_volume`` into volume bars per setting.

    ``number`` is the bar's bucket: it rises in the order in which bars close.
    """
    keys = list(keys)
    s = rows.withColumn("_s", F.explode(settings_array(settings))).select("*", "_s.vpin", "_s.threshold").drop("_s")
    # Integral division: a decimal quotient is rounded and could reach the next bucket.
    s = s.withColumn("_b", F.expr(f"_c div CAST(threshold AS {EXACT})"))
    g = s.groupBy(*keys, "vpin", "_b").agg(
        F.max("epoch").alias("epoch"),
        F.min_by("open", F.col("_ord")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col("_ord")).alias("close"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
        # One digit less on either side keeps the sum at twelve exact places.
        (F.min("_c").cast("decimal(37,12)")
         + F.sum(F.coalesce(F.col("_v"), F.lit(0).cast(EXACT))).cast("decimal(37,12)")).alias("_reached"),
        F.sum("buy_volume").alias("buy_volume"),
        F.sum("sell_volume").alias("sell_volume"),
        F.sum(F.col("trades").cast("double")).alias("trades"),
        F.first("threshold").alias("threshold"),
    )
    last = g.groupBy(*keys, "vpin").agg(F.max("_b").alias("_last"))
    g = g.join(last, [*keys, "vpin"]).where(
        (F.col("_b") < F.col("_last")) | (F.expr(f"_reached div CAST(threshold AS {EXACT})") > F.col("_b")))
    return g.withColumnRenamed("_b", "number")


def bar_volume_bars(bars: DataFrame, settings: DataFrame) -> DataFrame:
    """Volume bars from one-minute bars; buy and sell volume by the tick rule on close."""
    r = with_running_volume(bars, ["epoch"], prev_cols=("close",))
    vol = F.coalesce(F.col("volume"), F.lit(0.0))
    buy = tick_rule_buy(F.col("close"), F.col("prev_close"), vol)
    r = r.withColumn("buy_volume", buy).withColumn("sell_volume", vol - buy).withColumn(
        "_ord", F.col("epoch")).withColumn("_v", F.coalesce(F.col("volume"), F.lit(0.0)).cast(EXACT))
    return bucket(r, settings).select(*VOLUME_BARS.fieldNames())


def trade_volume_bars(trades: DataFrame, settings: DataFrame, traded: DataFrame | None = None) -> DataFrame:
    """Volume bars from trades ordered by time then trade id; buy and sell from the aggressor side.

    Has the columns of volume bars and ``number``, which rises as bars close.
    If the trades do not start with an instrument's first one, ``traded`` has the exact
    ``volume`` of each ``instrument`` before them.
    """
    from barwright.operators.ticks import trade_order

    t = trades.select(
        "instrument", F.col("ts").alias("epoch"), "trade_id", F.col("price").alias("open"),
        F.col("price").alias("high"), F.col("price").alias("low"), F.col("price").alias("close"),
        F.col("size").alias("volume"), F.lit(1).cast("bigint").alias("trades"), "side",
        trade_order("ts", "trade_id").alias("_ord"),
    )
    r = with_running_volume(t, ["epoch", "trade_id"], chunk="hour")
    if traded is not None:
        earlier = traded.select("instrument", F.col("volume").alias("_earlier"))
        r = join_spread(r, earlier, ["instrument"], "epoch").withColumn("_c", (F.col("_c") + F.col("_earlier")).cast(EXACT)).drop("_earlier")
    r = r.withColumn("buy_volume", F.when(F.col("side") == "buy", F.col("volume")).otherwise(F.lit(0.0))).withColumn(
        "sell_volume", F.when(F.col("side") == "sell", F.col("volume")).otherwise(F.lit(0.0))).withColumn(
        "_v", F.col("volume").cast(EXACT))
    return bucket(r, settings).select(*VOLUME_BARS.fieldNames(), "number")


def imbalance_share(bars: DataFrame, n: int = 50, chunk_bars: int = 65536) -> DataFrame:
    """How one-sided trading was over each volume bar and the ``n - 1`` bars before it.

    ``toxicity`` is the volume left unbalanced between buyers and sellers over
    the volume of the same bars, NULL for the first ``n - 1`` bars of a series.

    ``bars`` has ``number`` in the order in which bars close.  Bars are counted
    through by chunks of numbers, then averaged in blocks that also hold the
    ``n - 1`` bars before them, so no task holds a whole series.
    """
    series = ["instrument", "vpin"]
    rows = bars.select(*series, "epoch", "volume", "number", F.abs(F.col("buy_volume") - F.col("sell_volume")).alias("imbalance"))
    rows = rows.withColumn("_chunk", F.floor(F.col("number") / chunk_bars))
    before = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*series, "_chunk").agg(F.count("*").alias("_n")).select(
        *series, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*series, "_chunk").orderBy("number")
    rows = rows.join(offsets, [*series, "_chunk"]).withColumn("_at", F.col("_before") + F.row_number().over(within) - 1)
    size = max(chunk_bars, n)
    own = F.floor(F.col("_at") / size)
    blocks = F.when(F.col("_at") % size > size - n, F.array(own, own + 1)).otherwise(F.array(own))
    latest = Window.partitionBy(*series, "_block").orderBy("_at").rowsBetween(1 - n, 0)
    share = F.try_divide(F.sum("imbalance").over(latest), F.sum("volume").over(latest))
    return (rows.withColumn("_block", F.explode(blocks))
            .withColumn("toxicity", F.when(F.col("_at") >= n - 1, F.least(share, F.lit(1.0))))
            .where(F.col("_block") == own).select(*series, "epoch", "volume", "imbalance", "toxicity"))
