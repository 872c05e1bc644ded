"""Table maintenance jobs: feed decoding, upserts, inserts, command edits and the integrity audit.

Each job keeps the stored bars as a keyed table under a new folder of the
work root, applies its change by rewriting only the touched partitions, and
returns the result the job is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import commands as cm
from barwright.operators import history
from barwright.plans.bars import load_current_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE
from barwright.schemas import MEASURES, OHLCVT_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import feed as fd
from barwright.sources.tables import read_table

BAR_COLUMNS = ["instrument", "epoch", *MEASURES]


def stored_table(spark: SparkSession, data_dir: str, root: str) -> KeyedTable:
    """A new stored bar table holding the current bars."""
    table = KeyedTable(spark, f"{root}/minute_bars", OHLCVT_KEY)
    return table.create(load_current_bars(spark, data_dir).select(*BAR_COLUMNS))


def load_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return fd.decode_feed(read_table(spark, data_dir, "feed_messages"))


def feed_record_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed bar records of the change feed; unparsable payloads and records are quarantined."""
    out_dir = out_dir or new_run_dir(spark, "feed")
    records, quarantine = load_records(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return records


FEED_CTE_BODY = r"""
msgs AS (SELECT DISTINCT msg_id, channel, received_at, payload FROM feed_messages),
valid AS (
  SELECT *, json_valid(payload) AND json_type(payload) IN ('ARRAY', 'OBJECT') AS ok, json_type(payload) = 'ARRAY' AS is_array FROM msgs
),
arrays AS (
  SELECT msg_id, received_at, payload, json_array_length(payload)::BIGINT AS n
  FROM (SELECT * FROM valid WHERE ok AND is_array)
),
recs AS (
  SELECT msg_id, received_at, 0 AS seq, payload::JSON AS r FROM valid WHERE ok AND NOT is_array
  UNION ALL
  SELECT msg_id, received_at, i AS seq, json_extract(payload, '$[' || i || ']') AS r
  FROM arrays, range(arrays.n) t(i)
),
typed AS (
  SELECT msg_id, seq::INT AS seq, received_at,
         try_cast(trim(json_extract_string(r, '$.Instrument')) AS BIGINT) AS instrument,
         CASE WHEN regexp_matches(trim(json_extract_string(r, '$.Epoch')), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_cast(replace(substr(trim(json_extract_string(r, '$.Epoch')), 1, 19), 'T', ' ') AS TIMESTAMP)
         END AS epoch,
         try_cast(trim(json_extract_string(r, '$.Open')) AS DOUBLE) AS open,
         try_cast(trim(json_extract_string(r, '$.High')) AS DOUBLE) AS high,
         try_cast(trim(json_extract_string(r, '$.Low')) AS DOUBLE) AS low,
         try_cast(trim(json_extract_string(r, '$.Close')) AS DOUBLE) AS close,
         try_cast(trim(json_extract_string(r, '$.Volume')) AS DOUBLE) AS volume,
         try_cast(trim(json_extract_string(r, '$.Trades')) AS BIGINT) AS trades
  FROM recs
),
records AS (SELECT * FROM typed WHERE instrument IS NOT NULL AND epoch IS NOT NULL),
incoming AS (
  SELECT instrument, epoch, open, high, low, close, volume, trades FROM records
  QUALIFY row_number() OVER (PARTITION BY instrument, epoch ORDER BY received_at DESC, msg_id DESC, seq DESC) = 1
)"""

FEED_RECORDS_SQL = f"WITH {FEED_CTE_BODY}\nSELECT * FROM records"

FEED_CTE = FEED_CTE_BODY

MESSAGE_SUMMARY_SQL = f"""WITH {FEED_CTE_BODY},
counts AS (SELECT msg_id, count(*) AS n FROM records GROUP BY msg_id)
SELECT v.msg_id, v.channel, v.received_at,
       CASE WHEN v.ok THEN coalesce(c.n, 0)::INT END AS records
FROM valid v LEFT JOIN counts c USING (msg_id)"""


def bar_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the latest feed record per key into the stored bars; return the new table."""
    root = root or new_run_dir(spark, "upsert")
    table = stored_table(spark, data_dir, root)
    incoming = fd.latest_per_key(load_records(spark, data_dir)[0]).select(*BAR_COLUMNS)
    table.upsert(incoming)
    return table.read().select(*BAR_COLUMNS)


UPSERT_SQL = f"""WITH {CURRENT_BARS_CTE}, {FEED_CTE_BODY}
SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars c
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.instrument = c.instrument AND i.epoch = c.epoch)
UNION ALL SELECT * FROM incoming"""


def bar_insert_if_absent(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert feed records only for keys the stored bars lack; return the new table."""
    root = root or new_run_dir(spark, "insert")
    table = stored_table(spark, data_dir, root)
    incoming = fd.latest_per_key(load_records(spark, data_dir)[0]).select(*BAR_COLUMNS)
    table.insert_if_absent(incoming)
    return table.read().select(*BAR_COLUMNS)


INSERT_IF_ABSENT_SQL = f"""WITH {CURRENT_BARS_CTE}, {FEED_CTE_BODY}
SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars
UNION ALL
SELECT * FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM current_bars c WHERE i.instrument = c.instrument AND i.epoch = c.epoch)"""


def load_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_commands")


def bar_strict_insert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Outcome of each create command; inserted rows are appended to the stored table."""
    root = root or new_run_dir(spark, "strict-insert")
    table = stored_table(spark, data_dir, root)
    outcome = cm.strict_insert(table.read(), load_commands(spark, data_dir)).checkpoint()
    table.append(outcome.where(F.col("status") == "inserted").select(*BAR_COLUMNS))
    return outcome.select("cmd_id", "instrument", "epoch", "status")


_COMMANDS_CTE = """
cmds AS (
  SELECT *, lower(trim(action)) AS act,
         open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
           AND volume IS NOT NULL AND trades IS NOT NULL AS complete
  FROM bar_commands
)"""

STRICT_INSERT_SQL = f"""WITH {CURRENT_BARS_CTE}, {_COMMANDS_CTE},
creates AS (
  SELECT c.*, EXISTS (SELECT 1 FROM current_bars s WHERE s.instrument = c.instrument AND s.epoch = c.epoch) AS stored,
         min(CASE WHEN complete THEN cmd_id END) OVER (PARTITION BY instrument, epoch) AS first_ok
  FROM cmds c WHERE act = 'create'
)
SELECT cmd_id, instrument, epoch,
       CASE WHEN stored OR (first_ok IS NOT NULL AND cmd_id > first_ok) THEN 'conflict'
            WHEN NOT complete THEN 'not_null' ELSE 'inserted' END AS status
FROM creates"""


def bar_update_by_key(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Update commands applied to existing bars; the stored table gets the last update per key."""
    root = root or new_run_dir(spark, "update")
    table = stored_table(spark, data_dir, root)
    applied = cm.updates_applied(table.read(), load_commands(spark, data_dir)).checkpoint()
    last = applied.groupBy(*OHLCVT_KEY).agg(F.max_by(F.struct(*MEASURES), "cmd_id").alias("_v"))
    table.upsert(last.select(*OHLCVT_KEY, *[F.col(f"_v.{m}").alias(m) for m in MEASURES]))
    return applied


UPDATE_BY_KEY_SQL = f"""WITH {CURRENT_BARS_CTE}, {_COMMANDS_CTE}
SELECT c.cmd_id, c.instrument, c.epoch, c.open, c.high, c.low, c.close, c.volume, c.trades
FROM cmds c WHERE act = 'update' AND complete
  AND EXISTS (SELECT 1 FROM current_bars s WHERE s.instrument = c.instrument AND s.epoch = c.epoch)"""


def bar_delete_by_key(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored bars named by delete commands, removed from the stored table and returned."""
    root = root or new_run_dir(spark, "delete")
    table = stored_table(spark, data_dir, root)
    removed = cm.deletes_applied(table.read(), load_commands(spark, data_dir)).checkpoint()
    table.delete_keys(removed.select(*OHLCVT_KEY))
    return removed


DELETE_BY_KEY_SQL = f"""WITH {CURRENT_BARS_CTE}, {_COMMANDS_CTE},
d AS (SELECT instrument, epoch, min(cmd_id) AS cmd_id FROM cmds WHERE act = 'delete' GROUP BY ALL)
SELECT d.cmd_id, s.instrument, s.epoch, s.open, s.high, s.low, s.close, s.volume, s.trades
FROM d JOIN current_bars s USING (instrument, epoch)"""


def bar_version_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version each bar has had, from deliveries, feed corrections and edit commands in time order.

    Unreadable feed messages and skipped commands are written below ``root`` with a reason.
    """
    root = root or new_run_dir(spark, "history")
    records, quarantine = load_records(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    writes = history.all_writes(read_table(spark, data_dir, "minute_bars"), records, load_commands(spark, data_dir))
    effects = history.replayed(writes).checkpoint()
    skipped = effects.where((F.col("origin") == "command") & ~F.col("effect").isin("version", "delete", "same"))
    skipped.select(F.col("first_id").alias("cmd_id"), *OHLCVT_KEY, F.col("effect").alias("reason")).write.mode("overwrite").parquet(
        f"{root}/skipped_commands")
    return history.versions(effects)


def bar_command_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All commands applied in command order; skipped commands are recorded with a reason."""
    root = root or new_run_dir(spark, "replay")
    table = stored_table(spark, data_dir, root)
    final, touched, skipped = cm.replay(table.read(), load_commands(spark, data_dir))
    skipped.write.mode("overwrite").parquet(f"{root}/skipped_commands")
    table.replace_keys(touched.checkpoint(), final.checkpoint())
    return table.read().select(*BAR_COLUMNS)


COMMAND_REPLAY_SQL = f"""WITH {CURRENT_BARS_CTE}, {_COMMANDS_CTE},
touched AS (SELECT DISTINCT instrument, epoch FROM cmds),
c AS (
  SELECT c.*, act IN ('create', 'update', 'delete') AND (act = 'delete' OR complete) AS valid,
         EXISTS (SELECT 1 FROM current_bars s WHERE s.instrument = c.instrument AND s.epoch = c.epoch) AS stored
  FROM cmds c
),
e AS (
  SELECT *, CASE WHEN valid AND act IN ('create', 'delete') THEN act END AS ex FROM c
),
p AS (
  SELECT *, coalesce(last_value(ex IGNORE NULLS) OVER (PARTITION BY instrument, epoch ORDER BY cmd_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'create', stored) AS present
  FROM e
),
a AS (
  SELECT *, valid AND ((act = 'create' AND NOT present) OR (act IN ('update', 'delete') AND present)) AS applied
  FROM p
),
k AS (
  SELECT instrument, epoch, any_value(stored) AS stored,
         arg_max(ex, cmd_id) FILTER (WHERE ex IS NOT NULL) AS last_ex,
         arg_max({{'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, 'trades': trades}}, cmd_id)
           FILTER (WHERE applied AND act IN ('create', 'update')) AS v
  FROM a GROUP BY instrument, epoch
),
final AS (
  SELECT k.instrument, k.epoch,
         CASE WHEN v IS NOT NULL THEN v.open ELSE s.open END AS open,
         CASE WHEN v IS NOT NULL THEN v.high ELSE s.high END AS high,
         CASE WHEN v IS NOT NULL THEN v.low ELSE s.low END AS low,
         CASE WHEN v IS NOT NULL THEN v.close ELSE s.close END AS close,
         CASE WHEN v IS NOT NULL THEN v.volume ELSE s.volume END AS volume,
         CASE WHEN v IS NOT NULL THEN v.trades ELSE s.trades END AS trades
  FROM k LEFT JOIN current_bars s USING (instrument, epoch)
  WHERE CASE WHEN last_ex IS NULL THEN k.stored ELSE last_ex = 'create' END
)
SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars s
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.instrument = s.instrument AND t.epoch = s.epoch)
UNION ALL SELECT * FROM final"""


def integrity_violations(raw_bars: DataFrame, instruments: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per broken table rule, with the raw rows involved."""
    from barwright.sources.bars import current_minute_bars

    key = OHLCVT_KEY
    measures = ["open", "high", "low", "close", "volume", "trades"]
    raw = raw_bars.select("instrument", "epoch", *measures, "ingested_at")
    # Distinct rows compared as JSON text, so rows differing only in NULLs count as different.
    dup = raw.groupBy(*key).agg(F.count("*").alias("rows"),
                                F.size(F.collect_set(F.to_json(F.struct(*measures, "ingested_at")))).alias("_distinct"))
    duplicate_key = dup.where(F.col("_distinct") > 1).select(
        F.lit("minute_bars").alias("table_name"), F.lit("duplicate_key").alias("rule"), *key, "rows")
    cur = current_minute_bars(raw_bars)
    incomplete = F.lit(False)
    for m in measures:
        incomplete = incomplete | F.col(m).isNull()
    not_null = cur.where(incomplete).select(
        F.lit("minute_bars").alias("table_name"), F.lit("not_null").alias("rule"), *key, F.lit(1).cast("bigint").alias("rows"))
    zero_close = cur.where(F.col("close") == 0).select(
        F.lit("minute_bars").alias("table_name"), F.lit("zero_close").alias("rule"), *key, F.lit(1).cast("bigint").alias("rows"))
    inst_ids = instruments.select(F.col("instrument_id").alias("instrument"))
    unknown_instrument = raw.join(inst_ids, "instrument", "left_anti").groupBy("instrument").agg(
        F.count("*").alias("rows")).select(
        F.lit("minute_bars").alias("table_name"), F.lit("unknown_instrument").alias("rule"), "instrument",
        F.lit(None).cast("timestamp_ntz").alias("epoch"), "rows")
    unknown_venue = instruments.join(venues.select("venue_id"), "venue_id", "left_anti").select(
        F.lit("instrument").alias("table_name"), F.lit("unknown_venue").alias("rule"),
        F.col("instrument_id").alias("instrument"), F.lit(None).cast("timestamp_ntz").alias("epoch"),
        F.lit(1).cast("bigint").alias("rows"))
    names = instruments.groupBy("venue_id", "name").agg(F.count("*").alias("rows"))
    duplicate_name = instruments.join(names.where(F.col("rows") > 1), ["venue_id", "name"]).select(
        F.lit("instrument").alias("table_name"), F.lit("duplicate_name").alias("rule"),
        F.col("instrument_id").alias("instrument"), F.lit(None).cast("timestamp_ntz").alias("epoch"), "rows")
    parts = [duplicate_key, not_null, zero_close, unknown_instrument, unknown_venue, duplicate_name]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows", F.col("rows").cast("bigint"))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the table rules in the raw bars and the instrument tables."""
    return integrity_violations(read_table(spark, data_dir, "minute_bars"), read_table(spark, data_dir, "instrument"),
                                read_table(spark, data_dir, "venue"))


INTEGRITY_AUDIT_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT 'minute_bars' AS table_name, 'duplicate_key' AS rule, instrument, epoch, count(*)::BIGINT AS rows
FROM minute_bars GROUP BY instrument, epoch
HAVING count(DISTINCT to_json({{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 't': trades,
                                'i': ingested_at}})) > 1
UNION ALL
SELECT 'minute_bars', 'not_null', instrument, epoch, 1 FROM current_bars
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL OR trades IS NULL
UNION ALL
SELECT 'minute_bars', 'zero_close', instrument, epoch, 1 FROM current_bars WHERE close = 0
UNION ALL
SELECT 'minute_bars', 'unknown_instrument', instrument, NULL::TIMESTAMP, count(*)::BIGINT FROM minute_bars
WHERE instrument NOT IN (SELECT instrument_id FROM instrument) GROUP BY instrument
UNION ALL
SELECT 'instrument', 'unknown_venue', instrument_id, NULL::TIMESTAMP, 1 FROM instrument
WHERE venue_id NOT IN (SELECT venue_id FROM venue)
UNION ALL
SELECT 'instrument', 'duplicate_name', i.instrument_id, NULL::TIMESTAMP, g.n FROM instrument i
JOIN (SELECT venue_id, name, count(*)::BIGINT AS n FROM instrument GROUP BY ALL HAVING count(*) > 1) g
  USING (venue_id, name)"""
