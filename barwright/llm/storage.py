"""Writing an intermediate table once and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwright.session import ensure_checkpoint_dir, new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder, and read again.

    Cuts the lineage, so that a lost executor costs no recomputation, and gives
    the optimizer the table's true size for choosing between join strategies.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
