"""Scan and lookup jobs over the stored bars, the instrument tables and run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.resolution import RESOLUTIONS, seconds_col, seconds_of
from barwright.operators import scans
from barwright.operators.premium import pair_candidates
from barwright.plans.bars import load_current_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE
from barwright.sources import backfill as bf
from barwright.sources import requests as rq
from barwright.sources.bars import current_ticks
from barwright.sources.feed import decode_feed
from barwright.sources.tables import read_table

BAR_COLUMNS = ["instrument", "epoch", "open", "high", "low", "close", "volume", "trades"]


def lookback_rows(backoff_ticks: int, resolution: str) -> int:
    """One-minute rows covering ``backoff_ticks`` output bars at ``resolution``."""
    return int(backoff_ticks) * seconds_of(resolution) // 60


def trailing_bar_scan(spark: SparkSession, data_dir: str, resolution: str = "1Min",
                      backoff_ticks: int = 10080) -> DataFrame:
    """Per instrument, the newest one-minute rows covering the look-back (a row count, not a time span)."""
    bars = load_current_bars(spark, data_dir).select(*BAR_COLUMNS)
    return scans.trailing(bars, lookback_rows(backoff_ticks, resolution))


def _trailing_sql(n: int) -> str:
    return f"""WITH {CURRENT_BARS_CTE}
SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars
QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY epoch DESC) <= {n}"""


TRAILING_WEEK_SQL = _trailing_sql(10080)


def trailing_bucket_scan(spark: SparkSession, data_dir: str, resolution: str = "1H",
                         backoff_ticks: int = 10080) -> DataFrame:
    """Trailing look-back extended back to the start of the bucket of its oldest row."""
    bars = load_current_bars(spark, data_dir).select(*BAR_COLUMNS)
    return scans.trailing_buckets(bars, lookback_rows(backoff_ticks, resolution), seconds_of(resolution))


TRAILING_HOURLY_BUCKETS_SQL = f"""WITH {CURRENT_BARS_CTE},
cut AS (
  SELECT instrument, min(epoch) AS oldest FROM (
    SELECT instrument, epoch FROM current_bars
    QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY epoch DESC) <= {10080 * 60})
  GROUP BY instrument
)
SELECT c.instrument, c.epoch, c.open, c.high, c.low, c.close, c.volume, c.trades
FROM current_bars c JOIN cut USING (instrument)
WHERE c.epoch >= make_timestamp(epoch_us(cut.oldest) - epoch_us(cut.oldest) % 3600000000)"""


def instrument_history(spark: SparkSession, data_dir: str, instruments: list[int] | None = None) -> DataFrame:
    """Every stored bar of the given instruments (default: legs of valid pairs), oldest first."""
    bars = load_current_bars(spark, data_dir).select(*BAR_COLUMNS)
    if instruments is None:
        pairs = pair_candidates(read_table(spark, data_dir, "instrument"))
        legs = pairs.select(F.col("spot_instrument").alias("instrument")).unionByName(
            pairs.select(F.col("futures_instrument").alias("instrument"))).distinct()
        chosen = bars.join(legs, "instrument", "left_semi")
    else:
        chosen = bars.where(F.col("instrument").isin([int(i) for i in instruments]))
    return chosen.orderBy("instrument", "epoch")


PAIR_LEGS_HISTORY_SQL = f"""WITH {CURRENT_BARS_CTE},
legs AS (
  SELECT s.instrument_id AS a, f.instrument_id AS b FROM instrument s JOIN instrument f
    ON f.name LIKE '%.P' AND s.name NOT LIKE '%.P' AND starts_with(f.name, s.name)
)
SELECT instrument, epoch, open, high, low, close, volume, trades FROM current_bars
WHERE instrument IN (SELECT a FROM legs UNION SELECT b FROM legs)
ORDER BY instrument, epoch"""


def ordered_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored bars in time order, ties by instrument."""
    return load_current_bars(spark, data_dir).orderBy("epoch", "instrument")


ORDERED_SCAN_SQL = f"WITH {CURRENT_BARS_CTE}\nSELECT * FROM current_bars ORDER BY epoch, instrument"


def latest_bars(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` newest bars of every instrument, ``rank`` 1 the newest."""
    bars = load_current_bars(spark, data_dir).select(*BAR_COLUMNS)
    return scans.latest(bars, n).select("instrument", F.col("rank").cast("int"), *BAR_COLUMNS[1:]).orderBy(
        "instrument", "rank")


LATEST_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT instrument, rank::INT AS rank, epoch, open, high, low, close, volume, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY epoch DESC) AS rank FROM current_bars)
WHERE rank <= 100 ORDER BY instrument, rank"""


def earliest_rows(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` stored bars in order of epoch, then instrument."""
    return scans.earliest(load_current_bars(spark, data_dir), n)


EARLIEST_ROWS_SQL = f"WITH {CURRENT_BARS_CTE}\nSELECT * FROM current_bars ORDER BY epoch, instrument LIMIT 10000"


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest epoch and row count per instrument in each bar source."""
    sources = {
        "bars": load_current_bars(spark, data_dir).select("instrument", "epoch"),
        "ticks": current_ticks(read_table(spark, data_dir, "ticks")).select("instrument", F.col("ts").alias("epoch")),
        "feed": decode_feed(read_table(spark, data_dir, "feed_messages"))[0].select("instrument", "epoch"),
        "backfill": bf.normalised(read_table(spark, data_dir, "backfill_lines")).select("instrument", "epoch"),
    }
    parts = [scans.high_water_marks(df).select(F.lit(name).alias("source"), "instrument", "last_epoch", "rows")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_marks_sql() -> str:
    """DuckDB statement for :func:`high_water_marks`."""
    from barwright.plans.backfill import BACKFILL_LINES_CTE
    from barwright.plans.keyed import FEED_CTE
    from barwright.plans.sql_parts import CURRENT_TICKS_CTE

    return f"""WITH {CURRENT_BARS_CTE}, {CURRENT_TICKS_CTE}, {FEED_CTE}, {BACKFILL_LINES_CTE}
SELECT 'bars' AS source, instrument, max(epoch) AS last_epoch, count(*)::BIGINT AS rows FROM current_bars GROUP BY ALL
UNION ALL
SELECT 'ticks', instrument, max(ts), count(*)::BIGINT FROM current_ticks GROUP BY ALL
UNION ALL
SELECT 'feed', instrument, max(epoch), count(*)::BIGINT FROM records GROUP BY ALL
UNION ALL
SELECT 'backfill', instrument, max(epoch), count(*)::BIGINT FROM normalised GROUP BY ALL"""


REQUESTS_CTE = r"""
req AS (
  SELECT request_id, body, json_valid(body) AS ok FROM run_requests
),
parsed AS (
  SELECT request_id, ok,
         CASE WHEN ok THEN body->>'$.resolution' END AS resolution,
         CASE WHEN ok AND json_type(body, '$.inst') = 'ARRAY' THEN json_array_length(body, '$.inst') END AS n,
         CASE WHEN ok THEN body->>'$.source' END AS source,
         CASE WHEN ok THEN try_cast(body->>'$.backoff_ticks' AS BIGINT) END AS backoff_ticks,
         CASE WHEN ok THEN try_cast(body->>'$.fdim' AS DOUBLE) END AS fdim,
         CASE WHEN ok THEN try_cast(body->>'$.thresh' AS DOUBLE) END AS thresh,
         CASE WHEN ok THEN try_cast(body->>'$.max_imfs' AS INT) END AS max_imfs,
         CASE WHEN ok THEN body->>'$.inst[0].Name' END AS name0,
         CASE WHEN ok THEN body->>'$.inst[1].Name' END AS name1
  FROM req
),
judged AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                 WHEN resolution IS NULL OR resolution NOT IN ('1Min', '5Min', '15Min', '30Min', '1H', '4H', '1D')
                   THEN 'bad_resolution'
                 WHEN n IS NULL OR n NOT IN (1, 2) THEN 'bad_instruments' END AS reason
  FROM parsed
),
dispatched AS (
  SELECT request_id,
         CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
         reason,
         CASE WHEN reason IS NULL THEN CASE WHEN n = 1 THEN 'single' ELSE 'pair' END END AS kind,
         resolution,
         CASE WHEN reason IS NULL THEN coalesce(source, 'market_store') ELSE source END AS source,
         CASE WHEN reason IS NULL THEN coalesce(backoff_ticks, 10080) ELSE backoff_ticks END AS backoff_ticks,
         CASE WHEN reason IS NULL THEN coalesce(fdim, 0.3) ELSE fdim END AS fdim,
         CASE WHEN reason IS NULL THEN coalesce(thresh, 0.0001) ELSE thresh END AS thresh,
         CASE WHEN reason IS NULL THEN coalesce(max_imfs, 16) ELSE max_imfs END AS max_imfs,
         n::INT AS n_instruments,
         CASE WHEN reason IS NULL AND n = 2
              THEN coalesce(ends_with(name1, '.P') AND starts_with(name1, name0), false) END AS pair_valid
  FROM judged
)"""

RUN_REQUEST_DISPATCH_SQL = f"WITH {REQUESTS_CTE}\nSELECT * FROM dispatched"


def empty_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments listed in accepted requests that have no stored bar at all."""
    listed = rq.requested_instruments(read_table(spark, data_dir, "run_requests"))
    have = load_current_bars(spark, data_dir).select("instrument").distinct()
    return listed.join(have, "instrument", "left_anti").select("request_id", "instrument", "name").distinct()


EMPTY_SERIES_SQL = f"""WITH {REQUESTS_CTE}, {CURRENT_BARS_CTE},
listed AS (
  SELECT DISTINCT d.request_id, (i->>'ID')::BIGINT AS instrument, i->>'Name' AS name
  FROM dispatched d JOIN run_requests r USING (request_id),
       unnest(json_extract(r.body, '$.inst[*]')) t(i)
  WHERE d.status = 'accepted'
)
SELECT * FROM listed l WHERE NOT EXISTS (SELECT 1 FROM current_bars c WHERE c.instrument = l.instrument)"""


def venue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue with the number of instruments listed on it."""
    venues = read_table(spark, data_dir, "venue")
    counts = read_table(spark, data_dir, "instrument").groupBy("venue_id").agg(F.count("*").alias("instruments"))
    return venues.join(counts, "venue_id", "left").select(
        "venue_id", "name", F.coalesce("instruments", F.lit(0)).cast("bigint").alias("instruments"))


VENUE_LISTING_SQL = """SELECT v.venue_id, v.name, count(i.instrument_id)::BIGINT AS instruments
FROM venue v LEFT JOIN instrument i ON i.venue_id = v.venue_id GROUP BY v.venue_id, v.name"""


def resolution_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolution label used by parsable requests, its seconds, whether it is valid, and its count."""
    labels = rq.resolution_labels(read_table(spark, data_dir, "run_requests"))
    g = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("requests"))
    secs = seconds_col(F.col("label"))
    return g.select("label", secs.alias("seconds"), F.coalesce(secs.isNotNull(), F.lit(False)).alias("valid"),
                    "requests")


RESOLUTION_CATALOG_SQL = f"""WITH {REQUESTS_CTE},
known AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v})" for k, v in RESOLUTIONS.items())}) t(label, seconds))
SELECT p.resolution AS label, k.seconds::BIGINT AS seconds, k.seconds IS NOT NULL AS valid,
       count(*)::BIGINT AS requests
FROM parsed p LEFT JOIN known k ON k.label = p.resolution
WHERE p.ok GROUP BY p.resolution, k.seconds"""
