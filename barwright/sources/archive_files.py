"""Reading a folder of archived CSV files line by line, with each line's number in its file.

Large files are read in several splits by different tasks, so no task knows how
many lines come before its own.  Each task numbers the lines of its splits; the
lines of all splits are counted, and every split's number of lines moves the
splits after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.session import ensure_checkpoint_dir

_SERVER = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _folder_name(spark: SparkSession, folder: str) -> str:
    """The folder's full path without the name of its store."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files under ``folder``: file_name (the path within it), line_no (from 1) and line.

    Lines end with LF or CR LF.  Files without any line give no row.  The lines are checkpointed
    once: the splits must not change between counting and numbering.
    """
    ensure_checkpoint_dir(spark)
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), _SERVER, "")
    read = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substring(path, len(_folder_name(spark, folder)) + 2, 1 << 20).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        # A task reads its splits one after another, so this rises by 1 within a split.
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    ).checkpoint()
    splits = read.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    # One row per split, so the window is small even for a huge file.
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_name", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return read.join(shifts, ["file_name", "_split"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
