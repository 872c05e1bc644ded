"""Bar edit commands (create, update, delete) applied in command order.

Commands on different keys never interact, so everything is a window or an
aggregate partitioned by the key (instrument, epoch): a hot instrument is
spread over its epochs.  Whether a key exists before a command follows from
the last valid create or delete before it (a create always leaves the key
present, a delete always leaves it absent), so no sequential loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.schemas import MEASURES, OHLCVT_KEY

ACTIONS = ("create", "update", "delete")
KEY = OHLCVT_KEY


def normalised(commands: DataFrame) -> DataFrame:
    """Commands with ``act`` (trimmed, lower-cased action) and ``complete`` (no NULL measure)."""
    complete = F.lit(True)
    for c in MEASURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return commands.withColumn("act", F.lower(F.trim("action"))).withColumn("complete", complete)


def _stored_flag(stored: DataFrame) -> DataFrame:
    return stored.select(*KEY).withColumn("_stored", F.lit(True))


def strict_insert(stored: DataFrame, commands: DataFrame) -> DataFrame:
    """Outcome of each create command: ``inserted``, ``conflict`` or ``not_null``.

    A create conflicts when the key is stored or an earlier create of the
    batch inserted it; otherwise one with a NULL measure is ``not_null``.
    """
    c = normalised(commands).where(F.col("act") == "create")
    c = c.join(_stored_flag(stored), KEY, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    w = Window.partitionBy(*KEY)
    first_ok = F.min(F.when(F.col("complete"), F.col("cmd_id"))).over(w)
    status = (
        F.when(F.col("_stored") | (first_ok.isNotNull() & (F.col("cmd_id") > first_ok)), F.lit("conflict"))
        .when(~F.col("complete"), F.lit("not_null"))
        .otherwise(F.lit("inserted"))
    )
    return c.select("cmd_id", *KEY, status.alias("status"), *MEASURES)


def updates_applied(stored: DataFrame, commands: DataFrame) -> DataFrame:
    """Update commands that change a stored bar: key stored and every measure given."""
    u = normalised(commands).where((F.col("act") == "update") & F.col("complete"))
    return u.join(stored.select(*KEY), KEY, "left_semi").select("cmd_id", *KEY, *MEASURES)


def deletes_applied(stored: DataFrame, commands: DataFrame) -> DataFrame:
    """Stored bars named by a delete command, with the lowest such command id."""
    d = normalised(commands).where(F.col("act") == "delete").groupBy(*KEY).agg(F.min("cmd_id").alias("cmd_id"))
    return d.join(stored, KEY).select("cmd_id", *KEY, *MEASURES)


def replay(stored: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all commands in ``cmd_id`` order.

    Returns ``(final_rows, touched_keys, skipped)``: the final bars of every
    key named by a command (keys left absent have no row), those keys, and
    the commands that changed nothing, with ``reason``.  Keys not named by
    any command keep their stored rows, which are not part of ``final_rows``.
    """
    c = normalised(commands)
    known = F.col("act").isin(*ACTIONS)
    valid = known & ((F.col("act") == "delete") | F.col("complete"))
    touched = c.select(*KEY).distinct()
    base = stored.join(touched, KEY, "left_semi")
    c = c.join(base.select(*KEY).withColumn("_stored", F.lit(True)), KEY, "left").withColumn(
        "_stored", F.coalesce("_stored", F.lit(False)))
    prior = Window.partitionBy(*KEY).orderBy("cmd_id").rowsBetween(Window.unboundedPreceding, -1)
    existence = F.when(valid & F.col("act").isin("create", "delete"), F.col("act"))
    c = c.withColumn("_valid", valid).withColumn("_ex", existence)
    last_change = F.last("_ex", ignorenulls=True).over(prior)
    present = F.when(last_change.isNull(), F.col("_stored")).otherwise(last_change == "create")
    c = c.withColumn("_present", present)
    applied = F.col("_valid") & (
        ((F.col("act") == "create") & ~F.col("_present"))
        | (F.col("act").isin("update", "delete") & F.col("_present"))
    )
    c = c.withColumn("_applied", applied)
    reason = (
        F.when(~known, F.lit("unknown_action"))
        .when(~F.col("_valid"), F.lit("null_measure"))
        .when(~F.col("_applied") & (F.col("act") == "create"), F.lit("key_exists"))
        .when(~F.col("_applied"), F.lit("key_absent"))
    )
    skipped = c.where(reason.isNotNull()).select("cmd_id", *KEY, "action", reason.alias("reason"))

    sets_values = F.col("_applied") & F.col("act").isin("create", "update")
    per_key = c.groupBy(*KEY).agg(
        F.max_by("_ex", F.when(F.col("_ex").isNotNull(), F.col("cmd_id"))).alias("_last_ex"),
        F.first("_stored").alias("_stored"),
        F.max_by(F.struct(*MEASURES), F.when(sets_values, F.col("cmd_id"))).alias("_vals"),
        F.max(F.when(sets_values, F.col("cmd_id"))).alias("_vals_id"),
    )
    final_present = F.when(F.col("_last_ex").isNull(), F.col("_stored")).otherwise(F.col("_last_ex") == "create")
    kept = per_key.where(final_present).join(base, KEY, "left")
    pick = F.col("_vals_id").isNotNull()
    final = kept.select(*KEY, *[F.when(pick, F.col(f"_vals.{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES])
    return final, touched, skipped


def apply_replay(stored: DataFrame, commands: DataFrame) -> DataFrame:
    """The whole table after all commands: untouched stored rows plus the replayed keys."""
    final, touched, _ = replay(stored, commands)
    return stored.join(touched, KEY, "left_anti").select(*KEY, *MEASURES).unionByName(final)

