"""Validation of the raw bar and trade feeds.

Raw deliveries repeat rows, correct earlier ones with later values and mix
NaN into the measures.  These operators turn them into one current row per
key.  Both shuffle on the full key (instrument and minute, or trade id), so a
hot instrument is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.schemas import MEASURES

BAR_COLUMNS = ["instrument", "epoch", *MEASURES, "ingested_at"]


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN by NULL in floating-point columns."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def current_minute_bars(raw: DataFrame) -> DataFrame:
    """One current row per (instrument, epoch), the latest delivery winning.

    The kept row has the latest ``ingested_at``; ties go to the greatest
    close, then the greatest volume, NULL lowest (the remaining measures
    break any further tie so the result is deterministic).  NaN measures
    become NULL first.  Epochs are kept as delivered.
    """
    bars = nan_to_null(raw.select(*BAR_COLUMNS), ["open", "high", "low", "close", "volume"])
    order = [F.col("ingested_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ["close", "volume", "open", "high", "low", "trades"]
    ]
    w = Window.partitionBy("instrument", "epoch").orderBy(*order)
    return (
        bars.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def normalise_side(side):
    """Aggressor side trimmed and lower-cased; anything but buy or sell is NULL."""
    s = F.lower(F.trim(side, F.lit(" \t\n\r\x0b\x0c")))
    return F.when(s.isin("buy", "sell"), s)


def dedupe_ticks(raw: DataFrame) -> DataFrame:
    """One row per trade id (greatest ts, then price), side normalised."""
    w = Window.partitionBy("trade_id").orderBy(F.col("ts").desc_nulls_last(), F.col("price").desc_nulls_last(),
                                               F.col("size").desc_nulls_last())
    return (
        raw.select("trade_id", "instrument", "ts", "price", "size", normalise_side(F.col("side")).alias("side"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_ticks(raw: DataFrame) -> DataFrame:
    """Validated trades: one row per trade id, positive size only."""
    return dedupe_ticks(raw).where(F.col("size") > 0)


def quarantined_ticks(raw: DataFrame) -> DataFrame:
    """Trades set aside by :func:`current_ticks` because their size is not positive."""
    return dedupe_ticks(raw).where(~(F.col("size") > 0) | F.col("size").isNull()).withColumn(
        "reason", F.lit("non_positive_size")
    )
