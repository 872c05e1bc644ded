"""Exports of stored bars: headerless CSV lines, JSON documents and bulk JSON arrays.

Times are written from their wall-clock text, never through a session time
zone.  Doubles use Spark's shortest round-trip text, so reading a line or
document back gives the row's values exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.timefmt import iso_z, plain, record_json
from barwright.schemas import MEASURES


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_lines(bars: DataFrame) -> DataFrame:
    """One headerless CSV line per bar: instrument, epoch, six measures; NULL as an empty field."""
    fields = [_text(F.col("instrument")), plain(F.col("epoch"))] + [_text(F.col(m)) for m in MEASURES]
    return bars.select("instrument", "epoch", F.concat_ws(",", *fields).alias("line"))


def write_lines(lines: DataFrame, path: str, order: tuple[str, ...] = ("epoch", "instrument")) -> None:
    """Write the ``line`` column as text files, globally sorted by ``order``."""
    lines.orderBy(*order).select("line").write.mode("overwrite").text(path)


def bar_document(prefix: str = "") -> Column:
    """The JSON document of a bar, with ISO epoch and JSON null for missing values."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return record_json({
        "Instrument": c("instrument"), "Epoch": iso_z(c("epoch")), "Open": c("open"), "High": c("high"),
        "Low": c("low"), "Close": c("close"), "Volume": c("volume"), "Trades": c("trades"),
    })


def record_feed(bars: DataFrame, channel: str = "ohlcvt") -> DataFrame:
    """One JSON document per bar for a downstream channel."""
    return bars.select("instrument", "epoch", F.lit(channel).alias("channel"), bar_document().alias("value"))


def chunk_positions(bars: DataFrame, keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Adds ``pos``: each row's 0-based position in its series, in epoch order.

    Positions come from per-day counts (a window over the small per-day
    summary) plus a rank inside the day, so no task ranks a whole series.
    """
    keys = list(keys)
    b = bars.withColumn("_day", F.to_date("epoch"))
    days = b.groupBy(*keys, "_day").agg(F.count("*").alias("_c"))
    wd = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_off", F.coalesce(F.sum("_c").over(wd), F.lit(0)))
    w = Window.partitionBy(*keys, "_day").orderBy("epoch")
    return (
        b.join(days.select(*keys, "_day", "_off"), [*keys, "_day"])
        .withColumn("pos", F.col("_off") + F.row_number().over(w) - 1)
        .drop("_day", "_off")
    )


def bulk_feed(bars: DataFrame, chunk_size: int = 500) -> DataFrame:
    """JSON arrays of at most ``chunk_size`` bar documents per instrument, in epoch order."""
    pos = chunk_positions(bars).withColumn("chunk", F.floor(F.col("pos") / F.lit(chunk_size)).cast("int"))
    docs = pos.select("instrument", "chunk", "epoch", bar_document().alias("_doc"))
    g = docs.groupBy("instrument", "chunk").agg(
        F.count("*").cast("int").alias("records"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.array_sort(F.collect_list(F.struct("epoch", "_doc"))).alias("_docs"),
    )
    value = F.concat(F.lit("["), F.array_join(F.transform("_docs", lambda x: x["_doc"]), ","), F.lit("]"))
    return g.select("instrument", "chunk", "records", "first_epoch", "last_epoch", value.alias("value"))
