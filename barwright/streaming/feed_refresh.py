"""Stream the bar change feed into the stored bars and keep series of touched instruments current.

The stored bar table carries, for rows that came from the feed, the record's
``(received_at, msg_id, seq)``.  An incoming record replaces a stored row only
when it is newer than what the row came from, so the final table does not
depend on how the stream is cut into batches, on replays or on restarts: it is
the batch upsert of the latest record per key.

Once the stream has caught up, the stored series are brought up to date.  Only
the buckets whose minutes changed are resampled, and only the differences that these
buckets reach are computed and written.  Decompositions depend on a whole series and are
renewed for every touched instrument.  A stop in between costs nothing: the
next run refreshes what was left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.resolution import bucket_start, seconds_of
from barwright.operators import modes
from barwright.operators import resample as rs
from barwright.operators.changed_ranges import changed_ranges, differences_in, rows_in
from barwright.operators.fracdiff import DEFAULT_FDIM, DEFAULT_THRESH, frac_diff_weights
from barwright.plans.series import series_tables
from barwright.schemas import EMD, MEASURES, OHLCVT_KEY
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import feed as fd

BAR_COLUMNS = ["instrument", "epoch", *MEASURES]
PROVENANCE = ["_received_at", "_msg_id", "_seq"]


def base_table(spark: SparkSession, path: str, bars: DataFrame) -> KeyedTable:
    """A stored bar table with empty provenance, created from ``bars``."""
    rows = bars.select(*BAR_COLUMNS).withColumns({
        "_received_at": F.lit(None).cast("timestamp_ntz"), "_msg_id": F.lit(None).cast("bigint"),
        "_seq": F.lit(None).cast("int")})
    return KeyedTable(spark, path, OHLCVT_KEY).create(rows)


def replace_series(table: KeyedTable, instruments: DataFrame, rows: DataFrame) -> None:
    """Replace every stored row of ``instruments`` in ``table`` by ``rows``."""
    if not table.exists():
        table.create(rows)
        return
    old_keys = table.read().join(instruments, "instrument", "left_semi").select(*table.key)
    keys = old_keys.unionByName(rows.select(*table.key)).distinct().checkpoint()
    table.replace_keys(keys, rows)


class FeedRefresh:
    """``foreachBatch`` handler applying feed messages to a stored bar table."""

    def __init__(self, spark: SparkSession, bars: KeyedTable, root: str, resolution: str = "1H",
                 d: float = DEFAULT_FDIM, thresh: float = DEFAULT_THRESH):
        self.spark = spark
        self.bars = bars
        self.root = root
        self.resolution = resolution
        self.d = d
        self.thresh = thresh
        self.tables = series_tables(spark, root)
        self.touched_path = f"{root}/touched_minutes"
        self.refreshed_path = f"{root}/refreshed_batches"
        self.quarantine_path = f"{root}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records, quarantine = fd.decode_feed(batch)
        quarantine.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch_id={batch_id}")
        incoming = fd.latest_per_key(records).select(
            *BAR_COLUMNS, F.col("received_at").alias("_received_at"), F.col("msg_id").alias("_msg_id"),
            F.col("seq").alias("_seq")).checkpoint()
        if incoming.isEmpty():
            return
        stored = self.bars.read_touching(incoming.select(*OHLCVT_KEY)).select(*OHLCVT_KEY, *PROVENANCE)
        # Equal: a batch that runs again after a stop must mark its minutes as changed again.
        newer = F.struct(*[F.col(f"i.{c}") for c in PROVENANCE]) >= F.struct(*[F.col(f"s.{c}") for c in PROVENANCE])
        winners = incoming.alias("i").join(stored.alias("s"), OHLCVT_KEY, "left").where(
            F.col("s._received_at").isNull() | newer).select(*OHLCVT_KEY, *[F.col(f"i.{c}") for c in
                                                             [*MEASURES, *PROVENANCE]]).checkpoint()
        self.bars.upsert(winners)
        changed = winners.select(*OHLCVT_KEY, F.lit(True).alias("changed"))
        touched = incoming.select(*OHLCVT_KEY).join(changed, OHLCVT_KEY, "left")
        touched.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.touched_path}/batch_id={batch_id}")

    def refresh_touched(self) -> None:
        """Refresh the instruments of all batches that no earlier refresh has seen."""
        if not KeyedTable(self.spark, self.touched_path, ["instrument"]).exists():
            return
        log = self.spark.read.parquet(self.touched_path)
        refreshed = KeyedTable(self.spark, self.refreshed_path, ["batch_id"])
        if refreshed.exists():
            log = log.join(self.spark.read.parquet(refreshed.path), "batch_id", "left_anti")
        log = log.checkpoint()
        if log.isEmpty():
            return
        self.refresh_series(log.where("changed").select(*OHLCVT_KEY).distinct())
        last = log.agg(F.max("batch_id")).first()[0]
        log.select("batch_id").distinct().write.mode("overwrite").parquet(f"{self.refreshed_path}/up_to={last}")

    def refresh_series(self, minutes: DataFrame) -> None:
        """Bring bars, differences and decompositions up to date with the stored bars at the changed ``minutes``."""
        seconds = seconds_of(self.resolution)
        instruments = minutes.select("instrument").distinct().checkpoint()
        minutes = minutes.select("instrument", "epoch")
        kept = self.tables["bars"]
        # An instrument without stored series starts with its whole history.
        new = instruments.join(kept.read().select("instrument").distinct(), "instrument", "left_anti") if kept.exists() else instruments
        minutes = minutes.unionByName(self.bars.read().join(new, "instrument", "left_semi").select("instrument", "epoch"))
        touched = minutes.select("instrument", bucket_start(F.col("epoch"), seconds).alias("epoch")).distinct().checkpoint()

        # A bucket lies within one day, the period by which the bars are stored.
        stored = self.bars.read_touching(touched).withColumn("_bucket", bucket_start(F.col("epoch"), seconds))
        within = stored.join(touched.withColumnRenamed("epoch", "_bucket"), ["instrument", "_bucket"], "left_semi").select(*BAR_COLUMNS)
        kept.upsert(rs.resample(within, self.resolution))

        bars = kept.read().where(F.col("resolution") == self.resolution).join(instruments, "instrument", "left_semi").checkpoint()
        ranges = changed_ranges(bars, touched, self.resolution, len(frac_diff_weights(self.d, self.thresh))).checkpoint()
        rows = differences_in(bars, ranges, self.resolution, self.d, self.thresh).checkpoint()
        differenced = self.tables["ffd"]
        if differenced.exists():
            key = differenced.key
            old = rows_in(differenced.read().select(*key), ranges)
            differenced.replace_keys(old.unionByName(rows.select(*key)).distinct().checkpoint(), rows)
        else:
            differenced.create(rows)
        if differenced.exists():
            whole = differenced.read().join(instruments, "instrument", "left_semi")
            emd = modes.decompose(whole, with_spectrum=True).select(*EMD.fieldNames()).checkpoint()
            replace_series(self.tables["emd"], instruments, emd)

    def touched_instruments(self) -> DataFrame:
        return self.spark.read.parquet(self.touched_path).select("instrument").distinct()
