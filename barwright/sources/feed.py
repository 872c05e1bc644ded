"""The bar change feed: JSON messages decoded into typed bar records.

Channel ``ohlcvt`` carries one JSON object per message, ``ohlcvt_bulk`` an
array of them.  Every field is read as text first, so a number written as a
string still parses; JSON null stays NULL.  Unparsable payloads, and records
without a readable instrument or epoch, go to a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.timefmt import wall_clock

RECORD_FIELDS = ["Instrument", "Epoch", "Open", "High", "Low", "Close", "Volume", "Trades"]
_RECORD = "struct<" + ",".join(f"{f}:string" for f in RECORD_FIELDS) + ">"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each ``msg_id`` once (redelivered copies are identical)."""
    return messages.dropDuplicates(["msg_id"])


def decode_feed(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode messages into bar records; return ``(records, quarantine)``.

    ``records``: msg_id, seq (array position from 0, 0 for an object),
    received_at, instrument, epoch, open, high, low, close, volume, trades.
    ``quarantine``: msg_id, seq (NULL for a whole message), reason.
    """
    m = distinct_messages(messages)
    payload = F.col("payload")
    begins = F.substring(F.ltrim(payload, F.lit(" \t\n\r")), 1, 1)
    valid = F.get_json_object(payload, "$").isNotNull() & begins.isin("[", "{")
    is_array = begins == "["
    recs = F.when(valid & is_array, F.from_json(payload, f"array<{_RECORD}>")).when(
        valid, F.array(F.from_json(payload, _RECORD)))
    parsed = m.withColumn("_recs", recs)
    bad_msgs = parsed.where(F.col("_recs").isNull()).select(
        "msg_id", F.lit(None).cast("int").alias("seq"), F.lit("unparsable").alias("reason"))
    exploded = parsed.where(F.col("_recs").isNotNull()).select(
        "msg_id", "received_at", F.posexplode("_recs").alias("seq", "r"))

    def num(field: str, type_name: str):
        return F.trim(F.col(f"r.{field}")).try_cast(type_name)

    whole = num("Trades", "decimal(38,9)")  # a count can be written as 12.0
    typed = exploded.select(
        "msg_id", F.col("seq").cast("int"), "received_at",
        num("Instrument", "bigint").alias("instrument"),
        wall_clock(F.col("r.Epoch")).alias("epoch"),
        *[num(f, "double").alias(f.lower()) for f in ["Open", "High", "Low", "Close", "Volume"]],
        F.coalesce(num("Trades", "bigint"), F.when(whole == F.floor(whole), whole.try_cast("bigint"))).alias("trades"),
    )
    bad_recs = typed.where(F.col("instrument").isNull() | F.col("epoch").isNull()).select(
        "msg_id", "seq", F.when(F.col("instrument").isNull(), F.lit("bad_instrument"))
        .otherwise(F.lit("bad_epoch")).alias("reason"))
    records = typed.where(F.col("instrument").isNotNull() & F.col("epoch").isNotNull())
    return records, bad_msgs.unionByName(bad_recs)


def latest_per_key(records: DataFrame) -> DataFrame:
    """One record per (instrument, epoch): greatest received_at, then msg_id, then seq."""
    w = Window.partitionBy("instrument", "epoch").orderBy(
        F.col("received_at").desc(), F.col("msg_id").desc(), F.col("seq").desc())
    return records.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
