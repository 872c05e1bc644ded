"""Backfill jobs over archived CSV exports: normalise, audit, bulk load, convert, sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions.timefmt import iso_z, plain, wall_clock
from barwright.operators import scans
from barwright.plans.bars import load_current_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE
from barwright.schemas import OHLCVT_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sinks.marked_archive import MarkedArchive
from barwright.sources import backfill as bf
from barwright.sources.archive_files import read_lines
from barwright.sources.tables import read_table

BAR_COLUMNS = ["instrument", "epoch", "open", "high", "low", "close", "volume", "trades"]


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_lines")


def load_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised backfill rows (lazy)."""
    return bf.normalised(load_lines(spark, data_dir))


def write_bulk_csv(rows: DataFrame, path: str) -> None:
    """Headerless CSV of the eight stored fields, sorted by epoch, times without zone."""
    (
        rows.orderBy("epoch", "instrument", "file_name", "line_no")
        .select(F.col("instrument").cast("string"), plain(F.col("epoch")).alias("epoch"),
                *[F.col(c).cast("string") for c in ["open", "high", "low", "close", "volume", "number"]])
        .write.mode("overwrite").option("header", "false").option("emptyValue", "").csv(path)
    )


def backfill_csv_normalise(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           skip_first_row: bool = False) -> DataFrame:
    """Normalise archive lines; write the quarantine, the missing-count audit and the bulk-load CSV.

    The missing trade counts are counted before zero-fill hides them.  With
    ``skip_first_row`` the first bar of each file in epoch order is dropped.
    """
    out_dir = out_dir or new_run_dir(spark, "backfill")
    lines = load_lines(spark, data_dir)
    bf.missing_trade_counts(lines).write.mode("overwrite").parquet(f"{out_dir}/missing_trade_counts")
    bf.quarantine(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rows = bf.normalised(lines)
    if skip_first_row:
        rows = bf.drop_first_row(rows)
    rows = rows.checkpoint()
    write_bulk_csv(rows, f"{out_dir}/bulk_csv")
    return rows


BACKFILL_LINES_CTE = r"""
hdr AS (
  SELECT file_name, trim(line) AS header, list_transform(string_split(line, ','), lambda x: trim(x)) AS names
  FROM backfill_lines WHERE line_no = 1
),
body AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.names, string_split(l.line, ',') AS fields
  FROM backfill_lines l JOIN hdr h USING (file_name) WHERE l.line_no > 1
),
sound AS (
  SELECT * FROM body
  WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#') AND trim(line) <> header
    AND len(fields) = len(names)
),
picked AS (
  SELECT file_name, line_no, names,
         trim(fields[list_position(names, 'instrument')]) AS instrument_text,
         trim(fields[list_position(names, 'epoch')]) AS epoch_text,
         trim(fields[list_position(names, 'open')]) AS open_text,
         trim(fields[list_position(names, 'high')]) AS high_text,
         trim(fields[list_position(names, 'low')]) AS low_text,
         trim(fields[list_position(names, 'close')]) AS close_text,
         trim(fields[list_position(names, 'volume')]) AS volume_text,
         trim(fields[list_position(names, 'number')]) AS number_text
  FROM sound
),
parsed AS (
  SELECT *, try_cast(instrument_text AS BIGINT) AS instrument,
         CASE WHEN regexp_matches(epoch_text, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_cast(replace(substr(epoch_text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS epoch,
         number_text IS NULL OR number_text = '' OR lower(number_text) = 'nan' AS number_missing
  FROM picked
),
kept AS (SELECT * FROM parsed WHERE instrument IS NOT NULL AND epoch IS NOT NULL),
normalised AS (
  SELECT file_name, line_no, instrument, epoch,
         coalesce(CASE WHEN lower(open_text) = 'nan' THEN NULL ELSE try_cast(open_text AS DOUBLE) END, 0) AS open,
         coalesce(CASE WHEN lower(high_text) = 'nan' THEN NULL ELSE try_cast(high_text AS DOUBLE) END, 0) AS high,
         coalesce(CASE WHEN lower(low_text) = 'nan' THEN NULL ELSE try_cast(low_text AS DOUBLE) END, 0) AS low,
         coalesce(CASE WHEN lower(close_text) = 'nan' THEN NULL ELSE try_cast(close_text AS DOUBLE) END, 0) AS close,
         coalesce(CASE WHEN lower(volume_text) = 'nan' THEN NULL ELSE try_cast(volume_text AS DOUBLE) END, 0) AS volume,
         trunc(coalesce(CASE WHEN lower(number_text) = 'nan' THEN NULL ELSE try_cast(number_text AS DOUBLE) END, 0))::BIGINT AS number
  FROM kept
)"""

NORMALISED_BACKFILL_SQL = f"WITH {BACKFILL_LINES_CTE}\nSELECT * FROM normalised"


def missing_trade_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived file: kept data lines, those without a trade count, and the first such line."""
    return bf.missing_trade_counts(load_lines(spark, data_dir))


MISSING_TRADE_COUNTS_SQL = f"""WITH {BACKFILL_LINES_CTE}
SELECT h.file_name, count(k.line_no)::BIGINT AS data_lines,
       count(k.line_no) FILTER (WHERE k.number_missing)::BIGINT AS missing_number,
       min(k.line_no) FILTER (WHERE k.number_missing)::BIGINT AS first_missing_line
FROM (SELECT DISTINCT file_name FROM hdr) h LEFT JOIN kept k USING (file_name)
GROUP BY h.file_name"""


def bulk_load(rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split normalised rows into accepted bars and rejected keys (with ``reason``).

    Identical repeats of a row count once.  A key is rejected when the batch
    holds different values for it, or when the table already holds it.
    """
    vals = rows.select("instrument", "epoch", "open", "high", "low", "close", "volume",
                       F.col("number").alias("trades")).distinct()
    per_key = vals.groupBy(*OHLCVT_KEY).agg(F.count("*").alias("_versions"))
    stored = table.select(*OHLCVT_KEY).withColumn("_stored", F.lit(True))
    judged = per_key.join(stored, OHLCVT_KEY, "left").withColumn(
        "reason",
        F.when(F.col("_versions") > 1, F.lit("conflicting_values")).when(F.col("_stored"), F.lit("key_exists")),
    )
    rejected = judged.where(F.col("reason").isNotNull()).select(*OHLCVT_KEY, "reason")
    accepted = vals.join(judged.where(F.col("reason").isNull()).select(*OHLCVT_KEY), OHLCVT_KEY)
    return accepted.select(*BAR_COLUMNS), rejected


def backfill_bulk_load(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load normalised backfill bars into the keyed bar table; return the accepted rows.

    Rejected keys go to a quarantine folder with their reason, and accepted
    rows are appended to the table.  Loading the same batch again adds nothing.
    """
    root = new_run_dir(spark, "bulk-load")
    table = KeyedTable(spark, table_path or f"{root}/minute_bars", OHLCVT_KEY)
    if not table.exists():
        table.create(load_current_bars(spark, data_dir).select(*BAR_COLUMNS))
    accepted, rejected = bulk_load(load_normalised(spark, data_dir), table.read())
    accepted = accepted.checkpoint()
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    table.append(accepted)
    return accepted


BULK_LOAD_SQL = f"""WITH {BACKFILL_LINES_CTE}, {CURRENT_BARS_CTE},
vals AS (SELECT DISTINCT instrument, epoch, open, high, low, close, volume, number AS trades FROM normalised),
per_key AS (SELECT instrument, epoch, count(*) AS versions FROM vals GROUP BY ALL)
SELECT v.* FROM vals v JOIN per_key p USING (instrument, epoch)
WHERE p.versions = 1 AND NOT EXISTS (
  SELECT 1 FROM current_bars c WHERE c.instrument = v.instrument AND c.epoch = v.epoch)"""


def load_archive_folder(spark: SparkSession, folder: str, table: KeyedTable, out_dir: str | None = None) -> DataFrame:
    """Load all CSV files under ``folder`` into the bar table and account for every line of every file.

    Bars are accepted by the rules of :func:`bulk_load`, over all files together,
    and appended to ``table``.  Quarantined lines (``quarantine``, with file, line
    number and reason) and rejected keys (``rejected``) are written to ``out_dir``.

    Returns one row per file: file_name, lines (header included), quarantined,
    first_quarantined (the lowest such line number), loaded and rejected (kept lines whose key was
    accepted or not), first_epoch and last_epoch (of the kept lines).  Loading the same folder
    again adds nothing: all its keys are then rejected.
    """
    out_dir = out_dir or new_run_dir(spark, "archive-folder")
    lines = read_lines(spark, folder)
    judged = bf.judged(lines).checkpoint()
    judged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason").write.parquet(f"{out_dir}/quarantine")
    kept = judged.where("reason IS NULL")
    accepted, rejected = bulk_load(kept, table.read())
    # Appending changes the table that the accepted rows are chosen by.
    accepted = accepted.checkpoint()
    rejected.write.parquet(f"{out_dir}/rejected")
    table.append(accepted)
    loaded = judged.join(accepted.select(*OHLCVT_KEY, F.lit(True).alias("accepted")), OHLCVT_KEY, "left")
    sound, fits = F.col("reason").isNull(), F.coalesce("accepted", F.lit(False))
    report = loaded.groupBy("file_name").agg(
        F.count_if(~sound).alias("quarantined"), F.min(F.when(~sound, F.col("line_no"))).alias("first_quarantined"),
        F.count_if(sound & fits).alias("loaded"), F.count_if(sound & ~fits).alias("rejected"),
        F.min(F.when(sound, F.col("epoch"))).alias("first_epoch"), F.max(F.when(sound, F.col("epoch"))).alias("last_epoch"))
    counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    none = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("quarantined", "loaded", "rejected")}
    return counts.join(report, "file_name", "left").select(
        "file_name", "lines", none["quarantined"], "first_quarantined", none["loaded"], none["rejected"], "first_epoch", "last_epoch")


def legacy_csv_convert(spark: SparkSession, data_dir: str, instrument_id: int = 1, vpin_id: int = 1) -> DataFrame:
    """Rows of files with a leading row id, stamped with the given instrument and setting ids."""
    return bf.legacy_rows(load_lines(spark, data_dir), instrument_id, vpin_id)


LEGACY_CONVERT_SQL = f"""WITH {BACKFILL_LINES_CTE}
SELECT n.file_name, n.line_no, 1::BIGINT AS instrument, 1::BIGINT AS vpin, n.epoch, n.open, n.high, n.low,
       n.close, n.volume, n.number::DOUBLE AS trades
FROM normalised n JOIN hdr h USING (file_name) WHERE h.names[1] = 'id'"""


def parse_bar_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct epoch text of the archives as wall-clock time and as ISO text with ``Z``."""
    texts = bf.picked(load_lines(spark, data_dir)).select(F.col("epoch_text").alias("text")).distinct()
    ep = wall_clock(F.col("text"))
    return texts.select("text", ep.alias("epoch"), iso_z(ep).alias("iso"))


TIMESTAMP_TEXTS_SQL = f"""WITH {BACKFILL_LINES_CTE},
texts AS (SELECT DISTINCT epoch_text AS text FROM picked),
p AS (
  SELECT text, CASE WHEN regexp_matches(text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
                    THEN try_cast(replace(substr(text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS epoch
  FROM texts
)
SELECT text, epoch, strftime(epoch, '%Y-%m-%dT%H:%M:%SZ') AS iso FROM p"""


def archive_rows(normalised: DataFrame) -> DataFrame:
    """One archive bar per key from normalised rows, the highest line number winning."""
    w = Window.partitionBy(*OHLCVT_KEY).orderBy(F.col("line_no").desc(), F.col("file_name").desc())
    return (
        normalised.withColumn("_r", F.row_number().over(w)).where("_r = 1")
        .select("instrument", "epoch", "open", "high", "low", "close", "volume", F.col("number").alias("trades"))
    )


def incremental_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars strictly newer than the archive's newest epoch for their instrument."""
    return scans.newer_than_marks(load_current_bars(spark, data_dir), load_normalised(spark, data_dir))


INCREMENTAL_SCAN_SQL = f"""WITH {BACKFILL_LINES_CTE}, {CURRENT_BARS_CTE},
marks AS (SELECT instrument, max(epoch) AS mark FROM normalised GROUP BY instrument)
SELECT c.* FROM current_bars c LEFT JOIN marks m USING (instrument)
WHERE m.mark IS NULL OR c.epoch > m.mark"""


def incremental_bar_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring an archive of bars up to date from the stored bars; return the archive after the run.

    The archive starts as the backfill rows; the run appends only stored bars
    newer than the archive's mark per instrument and records the new marks.
    """
    root = root or new_run_dir(spark, "sync")
    archive = MarkedArchive(spark, root)
    archive.create(archive_rows(load_normalised(spark, data_dir)).withColumn("origin", F.lit("backfill")))
    archive.sync(load_current_bars(spark, data_dir).select(*BAR_COLUMNS, F.lit("stored").alias("origin")))
    return archive.bars.read().select(*BAR_COLUMNS, "origin")


INCREMENTAL_SYNC_SQL = f"""WITH {BACKFILL_LINES_CTE}, {CURRENT_BARS_CTE},
archive AS (
  SELECT instrument, epoch, open, high, low, close, volume, number AS trades, 'backfill' AS origin
  FROM normalised
  QUALIFY row_number() OVER (PARTITION BY instrument, epoch ORDER BY line_no DESC, file_name DESC) = 1
),
marks AS (SELECT instrument, max(epoch) AS mark FROM archive GROUP BY instrument)
SELECT * FROM archive
UNION ALL
SELECT c.instrument, c.epoch, c.open, c.high, c.low, c.close, c.volume, c.trades, 'stored' AS origin
FROM current_bars c LEFT JOIN marks m USING (instrument)
WHERE m.mark IS NULL OR c.epoch > m.mark"""
