"""Keyed Parquet tables maintained by joins and partition rewrites.

A table is a Parquet folder partitioned by a period of its time column
(``bar_day`` by default).  Upserts, inserts and deletes compute the new
contents of only the partitions they touch, write them to a staging folder
and then overwrite exactly those partitions (dynamic partition overwrite),
so a batch never rewrites the whole table and never overwrites a path the
same plan is still reading.  A touched partition left without rows is
overwritten with an empty write, so deleted rows cannot reappear.

This is single-writer and not atomic across partitions.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwright.session import new_run_dir, remove_own_folder

PERIODS = {"day": "bar_day", "month": "bar_month"}


def _period_col(period: str, time_col: str):
    if period == "day":
        return F.to_date(F.col(time_col))
    if period == "month":
        return F.to_date(F.date_trunc("MM", F.col(time_col)))
    raise ValueError(f"unknown period {period!r}")


@contextmanager
def held(df: DataFrame):
    """Keep ``df`` computed (memory, then local disk) while one table operation reads it twice.

    An upsert lists the partitions its input touches and then merges the same
    input, so without this the input's whole lineage would run twice.  A
    lost executor only means recomputing its blocks from the lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


class KeyedTable:
    """A Parquet table with a declared key, partitioned by a period of ``time_col``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], time_col: str = "epoch",
                 period: str = "day", extra_partitions: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.time_col = time_col
        self.period = period
        self.part_col = PERIODS[period]
        self.labels = extra_partitions
        self.partitions = [*extra_partitions, self.part_col]

    # -- reading ---------------------------------------------------------
    def _all(self) -> DataFrame:
        """The stored rows with their partition columns.

        Partition labels are text.  Left to itself, Spark would take the label
        ``1D`` for the number 1.0.
        """
        found = self.spark.read.parquet(self.path).schema
        fields = [T.StructField(f.name, T.StringType()) if f.name in self.labels else f for f in found.fields]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path)

    def read(self) -> DataFrame:
        return self._all().drop(self.part_col)

    def exists(self) -> bool:
        """Whether the table has a partition.  One created without rows has none, nor a schema to read."""
        jvm = self.spark.sparkContext._jvm
        partitions = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*=*")
        fs = partitions.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.globStatus(partitions))

    # -- writing ---------------------------------------------------------
    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.part_col, _period_col(self.period, self.time_col))

    def _write(self, df: DataFrame, path: str, mode: str, replaced: str = "dynamic", in_place: bool = False) -> None:
        # REBALANCE hashes rows by table partition; adaptive execution then splits
        # a skewed (hot) partition over several tasks and merges small ones, so
        # files stay near the advisory size without a sampling pass.  With
        # in_place each task writes the rows that it has, without a shuffle.
        order = [*self.partitions, *[k for k in self.key if k not in self.partitions]]
        (
            (df if in_place else df.hint("rebalance", *self.partitions))
            .sortWithinPartitions(*order)
            .write.mode(mode)
            .option("compression", "zstd")
            .option("partitionOverwriteMode", replaced)
            .option("maxRecordsPerFile", 5_000_000)
            .partitionBy(*self.partitions)
            .parquet(path)
        )

    def create(self, df: DataFrame, in_place: bool = False) -> "KeyedTable":
        """Write ``df`` as the whole table, replacing anything at the path."""
        self._write(self._with_part(df), self.path, "overwrite", replaced="static", in_place=in_place)
        return self

    def _touched(self, rows: DataFrame) -> list:
        """The partitions that ``rows`` fall into: one row per label and period, so few even for a long history."""
        return rows.select(*self.partitions).distinct().collect()

    def _stored_in(self, parts: list) -> DataFrame:
        stored = self._all()
        if not parts:
            return stored.limit(0)
        cond = None
        for c in self.partitions:
            vals = sorted({r[c] for r in parts}, key=str)
            term = F.col(c).isin(vals)
            cond = term if cond is None else cond & term
        return stored.where(cond)

    def read_touching(self, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``rows`` (with ``time_col``) fall into."""
        parts = self._touched(self._with_part(rows))
        return self._stored_in(parts).drop(self.part_col)

    def replace_partitions(self, parts: list, new_contents: DataFrame, in_place: bool = False) -> None:
        """Overwrite the listed partitions with ``new_contents`` (which has partition columns)."""
        staging = new_run_dir(self.spark, "staging")
        self._write(new_contents, staging, "overwrite", in_place=in_place)
        # The schema is given because an emptied batch leaves no file to infer it from.
        staged = self.spark.read.schema(new_contents.schema).parquet(staging)
        self._write(staged, self.path, "overwrite")
        present = {tuple(r) for r in staged.select(*self.partitions).distinct().collect()}
        schema = staged.drop(*self.partitions).schema
        for r in parts:
            values = tuple(r[c] for c in self.partitions)
            if values in present:
                continue
            sub = "/".join(f"{c}={v}" for c, v in zip(self.partitions, values))
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/{sub}")
        remove_own_folder(self.spark, staging)

    def upsert(self, incoming: DataFrame) -> None:
        """Incoming rows replace every non-key column of stored rows with the same key.

        A table that does not exist yet is created from ``incoming``.  A batch
        that holds a key twice is refused, since either row could win.
        """
        with held(self._with_part(incoming)) as inc:
            if not inc.groupBy(*self.key).count().where("count > 1").isEmpty():
                raise ValueError(f"the batch holds a key more than once: {', '.join(self.key)}")
            self._merge(inc, inc)

    def upsert_series(self, incoming: DataFrame, keys: DataFrame) -> None:
        """:meth:`upsert` of long series, with so many rows that each task fills files of its own.

        ``keys`` has the key of every incoming row and is cheap to read.  So ``incoming`` is computed
        once and goes straight to the table's files: it is neither kept nor shuffled.  The caller
        guarantees that no key comes twice.
        """
        self._merge(self._with_part(incoming), self._with_part(keys.select(*self.key)), in_place=True)

    def _merge(self, incoming: DataFrame, keys: DataFrame, in_place: bool = False) -> None:
        if not self.exists():
            self.create(incoming, in_place)
            return
        parts = self._touched(keys)
        stored = self._stored_in(parts)
        merged = stored.join(keys.select(*self.key), self.key, "left_anti").unionByName(incoming)
        self.replace_partitions(parts, merged, in_place)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all stored rows of ``keys`` by ``rows`` (whose keys are among ``keys``).

        Keys without a row in ``rows`` end up removed.
        """
        with held(self._with_part(keys.select(*self.key))) as ks, held(self._with_part(rows)) as rs:
            parts = self._touched(ks)
            stored = self._stored_in(parts)
            merged = stored.join(ks.select(*self.key), self.key, "left_anti").unionByName(rs)
            self.replace_partitions(parts, merged)

    def insert_if_absent(self, incoming: DataFrame) -> None:
        """Add incoming rows whose key is not stored; stored rows win."""
        with held(self._with_part(incoming)) as inc:
            parts = self._touched(inc)
            stored = self._stored_in(parts)
            merged = stored.unionByName(inc.join(stored.select(*self.key), self.key, "left_anti"))
            self.replace_partitions(parts, merged)

    def delete_keys(self, keys: DataFrame) -> None:
        """Remove stored rows whose key is in ``keys``."""
        with held(self._with_part(keys.select(*self.key))) as ks:
            parts = self._touched(ks)
            stored = self._stored_in(parts)
            self.replace_partitions(parts, stored.join(ks.select(*self.key), self.key, "left_anti"))

    def append(self, rows: DataFrame) -> None:
        """Append rows (the caller guarantees their keys are new)."""
        self._write(self._with_part(rows), self.path, "append")
