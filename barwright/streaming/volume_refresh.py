"""Keep volume bars current from a trade stream.

Where a bar begins depends on all volume traded before it, so a late trade moves every later bar of its
instrument.  The volume traded per hour is kept beside the trades.  It tells how much was
traded before the earliest new trade, which bar was open then and in which hour that bar began.
Only trades from that hour on are read again, and only bars from that one on are
replaced or withdrawn.  For trades in time order that is the open bar alone.

Everything a batch adds is written under its batch id, so a batch that runs
again after a stop replaces its own rows and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.operators.volume_bars import EXACT, settings_array, trade_volume_bars
from barwright.schemas import VOLUME_BARS, VOLUME_BARS_KEY
from barwright.session import join_spread
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources.bars import dedupe_ticks


class TickVolumeBars:
    """``foreachBatch`` handler keeping volume bars of every instrument and setting current."""

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame):
        self.spark = spark
        self.settings = settings
        self.trades = f"{root}/trades"
        self.volumes = f"{root}/hourly_volumes"
        # Trades at one time can close several bars, so the key alone does not tell bars apart.
        self.bars = KeyedTable(spark, f"{root}/volume_bars", [*VOLUME_BARS_KEY, "number"], period="month")

    def read(self) -> DataFrame:
        """The volume bars as they stand."""
        if not self.bars.exists():
            return self.spark.createDataFrame([], VOLUME_BARS)
        return self.bars.read().select(*VOLUME_BARS.fieldNames())

    def _new_trades(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's trades that no other batch has brought."""
        trades = dedupe_ticks(batch).withColumn("day", F.to_date("ts"))
        if KeyedTable(self.spark, self.trades, ["trade_id"]).exists():
            days = [r["day"] for r in trades.select("day").distinct().collect()]
            known = self.spark.read.parquet(self.trades).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
            trades = trades.join(known.select("trade_id"), "trade_id", "left_anti")
        return trades

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self._new_trades(batch, batch_id).checkpoint()
        new.write.mode("overwrite").partitionBy("day").parquet(f"{self.trades}/batch_id={batch_id}")
        hour = F.date_trunc("HOUR", F.col("ts")).cast("timestamp_ntz")
        sums = new.where("size > 0").groupBy("instrument", hour.alias("hour")).agg(F.sum(F.col("size").cast(EXACT)).cast(EXACT).alias("volume"))
        sums.write.mode("overwrite").parquet(f"{self.volumes}/batch_id={batch_id}")
        if new.where("size > 0").isEmpty():
            return

        starts = self._starts(new.where("size > 0").groupBy("instrument").agg(F.min(hour).alias("changed"))).checkpoint()
        first = F.date_trunc("HOUR", F.col("ts"))
        log = self.spark.read.parquet(self.trades).where(F.col("day") >= F.lit(starts.agg(F.to_date(F.min("hour"))).first()[0]))
        again = starts.groupBy("instrument").agg(F.min("hour").alias("hour"), F.min_by("volume", "hour").alias("volume"))
        trades = join_spread(log.where("size > 0"), again.select("instrument", "hour"), ["instrument"], "ts").where(first >= F.col("hour")).drop("hour")
        open_bars = starts.select("instrument", "vpin", "open_bar")
        later = lambda bars: join_spread(bars, open_bars, ["instrument", "vpin"], "epoch").where("number >= open_bar").drop("open_bar")
        bars = later(trade_volume_bars(trades, self.settings, again)).checkpoint()
        if self.bars.exists():
            outdated = later(self.bars.read()).select(*self.bars.key)
            self.bars.replace_keys(outdated.unionByName(bars.select(*self.bars.key)).distinct().checkpoint(), bars)
        else:
            self.bars.create(bars)

    def _starts(self, changed: DataFrame) -> DataFrame:
        """Per instrument and setting the bar that was open before the hour of the first change, and where to read from.

        ``hour`` is the latest one before which no trade belongs to the open bar, ``volume`` what was traded before it.
        """
        hours = self.spark.read.parquet(self.volumes).groupBy("instrument", "hour").agg(F.sum("volume").alias("_v"))
        before = Window.partitionBy("instrument").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.join(changed, "instrument").select(
            "instrument", "hour", "changed", F.coalesce(F.sum("_v").over(before), F.lit(0)).cast(EXACT).alias("volume"))
        at = hours.where("hour = changed").select("instrument", F.col("volume").alias("_at"), F.explode(settings_array(self.settings)).alias("_s"))
        at = at.select("instrument", "_s.vpin", F.expr(f"_at div CAST(_s.threshold AS {EXACT})").alias("open_bar"), F.col("_s.threshold").alias("_t"))
        begins = (F.col("open_bar").cast("decimal(20,0)") * F.col("_t").cast("decimal(38,12)")).cast(EXACT)
        return at.withColumn("_begins", begins).join(hours, "instrument").where("hour <= changed AND volume <= _begins").groupBy(
            "instrument", "vpin", "open_bar").agg(F.max("hour").alias("hour"), F.max("volume").alias("volume"))
