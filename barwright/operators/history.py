"""Every version a bar has had, from all writes to it in time order.

Writes to different bars never interact, so all windows are partitioned by the
bar's key and a hot instrument is spread over its epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators import commands as cm
from barwright.schemas import MEASURES, OHLCVT_KEY
from barwright.sources.bars import nan_to_null

DOUBLES = ["open", "high", "low", "close", "volume"]


def all_writes(deliveries: DataFrame, records: DataFrame, commands: DataFrame) -> DataFrame:
    """Deliveries, feed records and edit commands as one table of writes.

    ``at`` is the time of the write.  Writes of the same time are ordered by
    ``rank`` (deliveries, feed, commands) and then by ``first_id`` and ``second_id``.
    """
    def writes(df: DataFrame, at: str, rank: int, origin: str, first: str | None, second: str | None, act) -> DataFrame:
        ids = [(F.col(c) if c else F.lit(None)).cast("bigint").alias(n) for c, n in ((first, "first_id"), (second, "second_id"))]
        return df.select(*OHLCVT_KEY, *MEASURES, F.col(at).alias("at"), F.lit(rank).alias("rank"), F.lit(origin).alias("origin"),
                         *ids, act.alias("act"))

    put = F.lit("put")
    edits = nan_to_null(cm.normalised(commands), DOUBLES)
    known = F.col("act").isin(*cm.ACTIONS)
    act = F.when(~known, "unknown_action").when((F.col("act") != "delete") & ~F.col("complete"), "null_measure").otherwise(F.col("act"))
    return (writes(nan_to_null(deliveries, DOUBLES), "ingested_at", 0, "delivery", None, None, put)
            .unionByName(writes(nan_to_null(records, DOUBLES), "received_at", 1, "feed", "msg_id", "seq", put))
            .unionByName(writes(edits, "issued_at", 2, "command", "cmd_id", None, F.coalesce(act, F.lit("unknown_action")))))


def replayed(writes: DataFrame) -> DataFrame:
    """Adds what each write does: ``effect`` is ``version``, ``delete``, ``same`` or why a command is skipped.

    Deliveries and feed records always replace all measures.  A create needs
    the bar to be absent, an update or a delete needs it to be present.
    """
    order = ["at", "rank", "first_id", "second_id", "close", "volume", "open", "high", "low", "trades"]
    prior = Window.partitionBy(*OHLCVT_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    settles = F.when(F.col("act").isin("put", "create"), True).when(F.col("act") == "delete", False)
    rows = writes.withColumn("_present", F.coalesce(F.last(settles, ignorenulls=True).over(prior), F.lit(False)))
    sets = (F.col("act") == "put") | ((F.col("act") == "create") & ~F.col("_present")) | ((F.col("act") == "update") & F.col("_present"))
    rows = rows.withColumn("_sets", sets)
    before = F.last(F.when(F.col("_sets"), F.struct(*MEASURES)), ignorenulls=True).over(prior)
    effect = (F.when(F.col("_sets"), F.when(F.col("_present") & F.struct(*MEASURES).eqNullSafe(F.col("_before")), "same").otherwise("version"))
              .when(F.col("act") == "create", "key_exists")
              .when(F.col("act").isin("update", "delete") & ~F.col("_present"), "key_absent")
              .otherwise(F.col("act")))
    return rows.withColumn("_before", before).withColumn("effect", effect).drop("_present", "_sets", "_before")


def versions(effects: DataFrame) -> DataFrame:
    """One row per version of each bar, with the time span in which it was the current one.

    Versions count from 1 and go on after a delete.  ``valid_to`` is NULL for bars of the final table.
    """
    order = ["at", "rank", "first_id", "second_id", "close", "volume", "open", "high", "low", "trades"]
    w = Window.partitionBy(*OHLCVT_KEY).orderBy(*order)
    changes = effects.where(F.col("effect").isin("version", "delete"))
    number = F.count(F.when(F.col("effect") == "version", 1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (changes.withColumn("version", number).withColumn("valid_to", F.lead("at").over(w)).where(F.col("effect") == "version")
            .select(*OHLCVT_KEY, "version", *MEASURES, "origin", F.col("at").alias("valid_from"), "valid_to"))
