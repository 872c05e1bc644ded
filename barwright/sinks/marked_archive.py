"""A bar archive that knows, without being read, how far it reaches for each instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.scans import high_water_marks, newer_than_marks
from barwright.schemas import OHLCVT_KEY
from barwright.sinks.keyed_table import KeyedTable


class MarkedArchive:
    """Bars under ``root`` with one mark per instrument and batch: the newest epoch and the number of rows added.

    A batch is announced before its rows are written, and its marks follow after
    them.  If the newest batch has been announced but left no marks, it was interrupted: the
    next one then adds only rows that are missing, and counts all of them once.
    One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bars = KeyedTable(spark, f"{root}/archive", OHLCVT_KEY)
        self.announced = f"{root}/announced"
        self.marked = f"{root}/marks"

    def create(self, rows: DataFrame) -> "MarkedArchive":
        """Start the archive with ``rows``, replacing anything at its place."""
        self.bars.create(rows)
        self._announce(0, "overwrite")
        self._mark(self.bars.read() if self.bars.exists() else rows, 0, "overwrite")
        return self

    def _announce(self, batch: int, mode: str = "append") -> None:
        self.spark.range(1).select(F.lit(batch).cast("long").alias("batch")).write.mode(mode).parquet(self.announced)

    def _mark(self, rows: DataFrame, batch: int, mode: str = "append") -> None:
        # A single file appears as a whole or not at all.
        high_water_marks(rows).withColumn("batch", F.lit(batch).cast("long")).coalesce(1).write.mode(mode).parquet(self.marked)

    def marks(self) -> DataFrame:
        """last_epoch and rows of every archived instrument, merged from the marks of all batches."""
        rows = self.spark.read.parquet(self.marked)
        return rows.groupBy("instrument").agg(F.max("last_epoch").alias("last_epoch"), F.sum("rows").alias("rows"))

    def sync(self, stored: DataFrame) -> DataFrame:
        """Add the ``stored`` bars newer than their instrument's mark, and return them.

        Only ``stored`` and the marks are read.  Running it again right away adds nothing.
        """
        new = newer_than_marks(stored, self.marks().select("instrument", F.col("last_epoch").alias("epoch"))).checkpoint()
        if new.isEmpty():
            return new
        last = self.spark.read.parquet(self.marked).agg(F.max("batch")).first()[0] or 0
        announced = self.spark.read.parquet(self.announced).agg(F.max("batch")).first()[0]
        if announced > last and self.bars.exists():
            self.bars.insert_if_absent(new)
        else:
            self._announce(last + 1)
            self.bars.append(new)
        self._mark(new, last + 1)
        return new
