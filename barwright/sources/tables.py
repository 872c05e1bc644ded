"""Reading the raw tables of a data folder, as batches or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import RAW_TABLES
from barwright.session import ensure_checkpoint_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` of ``data_dir`` with its declared schema."""
    ensure_checkpoint_dir(spark)
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream.

    The folder is watched for ``name.parquet`` or ``name*.parquet``, be it a
    file or a folder of part files; every new file becomes part of a later
    micro-batch.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
