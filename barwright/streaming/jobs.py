"""Streaming jobs: feed upserts with series refresh, feed subscription, trade and volume bars, and command edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import commands as cm
from barwright.operators import ticks as tk
from barwright.plans.bars import load_current_bars
from barwright.plans.series import FFD_COLUMNS, frac_diff_sql
from barwright.plans.keyed import FEED_CTE
from barwright.schemas import FFD, MEASURES, OHLCVT, OHLCVT_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import feed as fd
from barwright.sources.bars import dedupe_ticks
from barwright.sources.tables import read_table, stream_table
from barwright.streaming import run_until_caught_up
from barwright.streaming.feed_refresh import FeedRefresh, base_table
from barwright.streaming.volume_refresh import TickVolumeBars

BAR_COLUMNS = ["instrument", "epoch", *MEASURES]


def feed_refresh_stream(spark: SparkSession, stream: DataFrame, base_bars: DataFrame, root: str,
                        series: bool = True) -> FeedRefresh:
    """Apply a stream of feed messages to a new stored bar table under ``root``."""
    bars = KeyedTable(spark, f"{root}/minute_bars", OHLCVT_KEY)
    if not bars.exists():
        base_table(spark, bars.path, base_bars)
    handler = FeedRefresh(spark, bars, root)
    run_until_caught_up(stream, handler, f"{root}/checkpoint")
    if series:
        handler.refresh_touched()
    return handler


def bar_feed_rolling_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored bars after streaming the whole change feed into them."""
    root = root or new_run_dir(spark, "feed-stream")
    handler = feed_refresh_stream(spark, stream_table(spark, data_dir, "feed_messages"),
                                  load_current_bars(spark, data_dir), root)
    return handler.bars.read().select(*BAR_COLUMNS)


def rolling_feature_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Differenced rows of every instrument the streamed feed touched, as kept current by the stream."""
    root = root or new_run_dir(spark, "feed-series")
    handler = feed_refresh_stream(spark, stream_table(spark, data_dir, "feed_messages"),
                                  load_current_bars(spark, data_dir), root)
    if not handler.tables["ffd"].exists():
        return spark.createDataFrame([], FFD)
    ffd = handler.tables["ffd"].read()
    return ffd.join(handler.touched_instruments(), "instrument", "left_semi").select(*FFD_COLUMNS)


TOUCHED_SERIES_SQL = frac_diff_sql(
    source="touched_bars",
    extra_ctes=[FEED_CTE, """
final_bars AS (
  SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars c
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.instrument = c.instrument AND i.epoch = c.epoch)
  UNION ALL SELECT * FROM incoming
),
touched_bars AS (SELECT * FROM final_bars WHERE instrument IN (SELECT instrument FROM records))"""],
)


def subscribe(stream: DataFrame, callback, checkpoint: str, remember: str = "7 days") -> None:
    """Hand each message of a stream to ``callback(messages, batch_id)`` once.

    Copies of a message that arrive within ``remember`` of the first one are
    left out, across restarts too; older ids are forgotten, so what is kept does not grow
    with the feed.  No message is too late, since its arrival counts and not
    ``received_at``.  A batch re-run after a failure hands over the same messages with the
    same batch id, so a callback that writes by batch id takes effect exactly once.
    """
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)

    def hand_over(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.drop("_arrived").checkpoint()
        if not msgs.isEmpty():
            callback(msgs, batch_id)

    run_until_caught_up(arrived.dropDuplicatesWithinWatermark(["msg_id"]), hand_over, checkpoint)


def message_summary(msgs: DataFrame) -> DataFrame:
    """Per message: channel, received_at and the number of valid records (NULL if unparsable)."""
    records, quarantine = fd.decode_feed(msgs)
    counts = records.groupBy("msg_id").agg(F.count("*").cast("int").alias("records"))
    bad = quarantine.where(F.col("reason") == "unparsable").select("msg_id", F.lit(True).alias("_bad"))
    return msgs.select("msg_id", "channel", "received_at").join(counts, "msg_id", "left").join(
        bad, "msg_id", "left").select(
        "msg_id", "channel", "received_at",
        F.when(F.col("_bad"), F.lit(None).cast("int")).otherwise(F.coalesce("records", F.lit(0))).alias("records"))


def bar_change_subscription(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every feed message handed once to a callback that records its summary."""
    root = root or new_run_dir(spark, "subscription")
    handled = f"{root}/handled"

    def record(msgs: DataFrame, batch_id: int) -> None:
        message_summary(msgs).write.mode("overwrite").parquet(f"{handled}/batch_id={batch_id}")

    subscribe(stream_table(spark, data_dir, "feed_messages"), record, f"{root}/checkpoint")
    schema = "msg_id bigint, channel string, received_at timestamp_ntz, records int"
    if not KeyedTable(spark, handled, ["msg_id"]).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(handled).select("msg_id", "channel", "received_at", "records")


class TickBars:
    """``foreachBatch`` handler keeping one-minute bars current from a trade stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.trades = KeyedTable(spark, f"{root}/trades", ["trade_id"], time_col="ts")
        self.bars = KeyedTable(spark, f"{root}/tick_bars", OHLCVT_KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = dedupe_ticks(batch).checkpoint()
        if new.isEmpty():
            return
        if self.trades.exists():
            self.trades.insert_if_absent(new)
        else:
            self.trades.create(new)
        touched = new.where(F.col("size") > 0).select(
            "instrument", F.window("ts", "60 seconds").start.alias("epoch")).distinct().checkpoint()
        logged = self.trades.read_touching(new.select("ts")).where(F.col("size") > 0)
        logged = logged.withColumn("epoch", F.window("ts", "60 seconds").start).join(
            touched, ["instrument", "epoch"], "left_semi").drop("epoch")
        bars = tk.tick_bars(logged, "1Min").checkpoint()
        if self.bars.exists():
            self.bars.replace_keys(touched, bars)
        else:
            self.bars.create(bars)


def tick_bar_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute bars from the trade stream, updated as late trades arrive."""
    root = root or new_run_dir(spark, "tick-stream")
    handler = TickBars(spark, root)
    run_until_caught_up(stream_table(spark, data_dir, "ticks"), handler, f"{root}/checkpoint")
    if not handler.bars.exists():
        return spark.createDataFrame([], OHLCVT)
    return handler.bars.read().select(*BAR_COLUMNS)


def tick_volume_bar_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Volume bars from the trade stream at every setting, altered and withdrawn as late trades arrive."""
    root = root or new_run_dir(spark, "volume-stream")
    handler = TickVolumeBars(spark, root, read_table(spark, data_dir, "vpin_setting"))
    run_until_caught_up(stream_table(spark, data_dir, "ticks"), handler, f"{root}/checkpoint")
    return handler.read()


class CommandStream:
    """``foreachBatch`` handler replaying bar edit commands on a stored table.

    Every command is kept in a log; for the keys a batch touches, the final
    rows are replayed from the base bars and all logged commands of those
    keys, so a late command still takes effect in command order.
    """

    def __init__(self, spark: SparkSession, base: KeyedTable, root: str):
        self.base = base
        self.log = KeyedTable(spark, f"{root}/commands", ["cmd_id"], time_col="epoch")
        self.out = KeyedTable(spark, f"{root}/minute_bars", OHLCVT_KEY)
        if not self.out.exists():
            self.out.create(base.read().select(*BAR_COLUMNS))
        self.skipped = f"{root}/skipped_commands"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["cmd_id"]).checkpoint()
        if new.isEmpty():
            return
        if self.log.exists():
            self.log.insert_if_absent(new)
        else:
            self.log.create(new)
        keys = new.select(*OHLCVT_KEY).distinct().checkpoint()
        cmds = self.log.read_touching(keys).join(keys, OHLCVT_KEY, "left_semi")
        base = self.base.read_touching(keys).join(keys, OHLCVT_KEY, "left_semi").select(*BAR_COLUMNS)
        final, touched, skipped = cm.replay(base, cmds)
        skipped.write.mode("overwrite").parquet(f"{self.skipped}/batch_id={batch_id}")
        self.out.replace_keys(touched.checkpoint(), final.checkpoint())


def command_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored bars after applying the bar command stream in command order."""
    root = root or new_run_dir(spark, "command-stream")
    base = KeyedTable(spark, f"{root}/base_bars", OHLCVT_KEY).create(
        load_current_bars(spark, data_dir).select(*BAR_COLUMNS))
    handler = CommandStream(spark, base, root)
    run_until_caught_up(stream_table(spark, data_dir, "bar_commands"), handler, f"{root}/checkpoint")
    return handler.out.read().select(*BAR_COLUMNS)
