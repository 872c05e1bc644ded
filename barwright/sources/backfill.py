"""Archived CSV bar exports, one table row per text line.

Line 1 of each file is its header.  A data line is quarantined when it is
empty, starts with ``#``, repeats the header or has another field count than
the header; fields are then picked by header name, so column order and
extra columns do not matter.  A line whose instrument or epoch cannot be
read is quarantined too.  Epochs keep the wall-clock time of their first 19
characters; any offset is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.timefmt import wall_clock
from barwright.session import join_spread

MEASURE_FIELDS = ["open", "high", "low", "close", "volume"]
FIELDS = ["instrument", "epoch", *MEASURE_FIELDS, "number"]


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text and trimmed column names."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.trim("line").alias("_header"),
        F.transform(F.split(F.col("line"), ","), lambda c: F.trim(c)).alias("_names"),
    )


def _field(name: str) -> Column:
    # NULL for a line that is too short: Spark may read its fields before it filters such lines out.
    return F.trim(F.get("_fields", (F.array_position("_names", name) - 1).cast("int")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, with its header's names and its split fields.

    Adds ``reason``: NULL for a structurally sound data line, otherwise why it
    is quarantined (``empty``, ``comment``, ``header``, ``field_count``).
    """
    # One file may hold a large share of all lines.
    body = join_spread(lines.where(F.col("line_no") > 1), headers(lines), ["file_name"], "line_no")
    t = F.trim("line")
    fields = F.split(F.col("line"), ",", -1)
    reason = (
        F.when(t == "", F.lit("empty"))
        .when(t.startswith("#"), F.lit("comment"))
        .when(t == F.col("_header"), F.lit("header"))
        .when(F.size(fields) != F.size("_names"), F.lit("field_count"))
    )
    return body.withColumn("_fields", fields).withColumn("reason", reason)


def _missing(v: Column) -> Column:
    return v.isNull() | (v == "") | (F.lower(v) == "nan")


def picked(lines: DataFrame) -> DataFrame:
    """Structurally sound data lines with the eight fields as trimmed text (``*_text``)."""
    d = data_lines(lines).where(F.col("reason").isNull())
    return d.select("file_name", "line_no", "_names", *[_field(c).alias(f"{c}_text") for c in FIELDS])


def parsed(lines: DataFrame) -> DataFrame:
    """Picked lines parsed before zero-fill, with ``reason`` for unreadable keys."""
    p = picked(lines)
    inst = F.col("instrument_text").try_cast("bigint")
    ep = wall_clock(F.col("epoch_text"))
    reason = F.when(inst.isNull(), F.lit("bad_instrument")).when(ep.isNull(), F.lit("bad_epoch"))
    return p.select(
        "file_name", "line_no", "_names", inst.alias("instrument"), ep.alias("epoch"),
        *[F.col(f"{c}_text") for c in [*MEASURE_FIELDS, "number"]],
        _missing(F.col("number_text")).alias("number_missing"),
        reason.alias("reason"),
    )


def _zero_filled(text: Column) -> Column:
    v = F.when(_missing(text), F.lit(None)).otherwise(text).try_cast("double")
    return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(0.0))


def normalised(lines: DataFrame) -> DataFrame:
    """Kept lines, zero-filled and typed: the normalised backfill rows."""
    p = parsed(lines).where(F.col("reason").isNull())
    return p.select(
        "file_name", "line_no", "instrument", "epoch",
        *[_zero_filled(F.col(f"{c}_text")).alias(c) for c in MEASURE_FIELDS],
        _zero_filled(F.col("number_text")).cast("bigint").alias("number"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that normalisation sets aside, with the reason."""
    structural = data_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    keys = parsed(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    keys = keys.join(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]).select(
        "file_name", "line_no", "line", "reason")
    return structural.unionByName(keys)


def judged(lines: DataFrame) -> DataFrame:
    """Every line after the header in one pass: its text, its reason if it is quarantined, or else its normalised fields."""
    d = data_lines(lines)
    sound = F.col("reason").isNull()
    instrument, epoch = _field("instrument").try_cast("bigint"), wall_clock(_field("epoch"))
    reason = F.coalesce("reason", F.when(instrument.isNull(), "bad_instrument").when(epoch.isNull(), "bad_epoch"))
    fields = {"instrument": instrument, "epoch": epoch, **{c: _zero_filled(_field(c)) for c in MEASURE_FIELDS},
              "number": _zero_filled(_field("number")).cast("bigint")}
    return d.select("file_name", "line_no", "line", reason.alias("reason"), *[F.when(sound, v).alias(c) for c, v in fields.items()])


def missing_trade_counts(lines: DataFrame) -> DataFrame:
    """Per file with a header: kept data lines, those missing a trade count, and the first of them."""
    p = parsed(lines).where(F.col("reason").isNull())
    agg = p.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("number_missing")).alias("missing_number"),
        F.min(F.when(F.col("number_missing"), F.col("line_no"))).alias("first_missing_line"),
    )
    files = headers(lines).select("file_name").distinct()
    return files.join(agg, "file_name", "left").select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("missing_number", F.lit(0)).cast("bigint").alias("missing_number"),
        F.col("first_missing_line").cast("bigint").alias("first_missing_line"),
    )


def legacy_rows(lines: DataFrame, instrument_id: int = 1, vpin_id: int = 1) -> DataFrame:
    """Rows of files whose header starts with ``id``, stamped with constant instrument and setting ids."""
    legacy_files = headers(lines).where(F.col("_names")[0] == "id").select("file_name")
    n = normalised(lines).join(legacy_files, "file_name", "left_semi")
    return n.select(
        "file_name", "line_no", F.lit(int(instrument_id)).cast("bigint").alias("instrument"),
        F.lit(int(vpin_id)).cast("bigint").alias("vpin"), "epoch", *MEASURE_FIELDS,
        F.col("number").cast("double").alias("trades"),
    )


def drop_first_row(rows: DataFrame) -> DataFrame:
    """Remove, per file, the first row in epoch order (ties by line number).

    An opt-in step for archives whose first exported bar is known to be
    partial.  The first row comes from a per-file aggregate and an anti join,
    so a large file is never ranked in one task.
    """
    first = rows.groupBy("file_name").agg(F.min(F.struct("epoch", "line_no")).alias("_f")).select(
        "file_name", F.col("_f.line_no").alias("line_no"))
    return rows.join(first, ["file_name", "line_no"], "left_anti")
