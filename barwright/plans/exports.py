"""Export jobs: headerless CSV, per-bar JSON documents and bulk JSON arrays of the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.plans.bars import load_current_bars
from barwright.session import new_run_dir
from barwright.sinks import exports as ex


def bar_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored bars as headerless CSV lines, written as a folder sorted by epoch."""
    lines = ex.csv_lines(load_current_bars(spark, data_dir)).checkpoint()
    ex.write_lines(lines, out_dir or f"{new_run_dir(spark, 'csv-export')}/bars_csv")
    return lines


def bar_record_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per stored bar, written as JSON lines for a downstream channel."""
    docs = ex.record_feed(load_current_bars(spark, data_dir)).checkpoint()
    docs.select("value").write.mode("overwrite").text(out_dir or f"{new_run_dir(spark, 'record-feed')}/ohlcvt")
    return docs


def bar_bulk_feed(spark: SparkSession, data_dir: str, chunk_size: int = 500) -> DataFrame:
    """JSON arrays of at most ``chunk_size`` bars per instrument chunk, in time order."""
    return ex.bulk_feed(load_current_bars(spark, data_dir), chunk_size)
