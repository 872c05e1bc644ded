"""Bar jobs: validated one-minute bars, resampling, dense calendars, gap reports.

Each job takes the folder of raw tables and returns a DataFrame; jobs that
maintain a stored table write it under a new folder of the session's work
root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.resolution import LABELS
from barwright.operators import resample as rs
from barwright.operators.closures import classify_gap_runs
from barwright.plans.sql_parts import CURRENT_BARS_CTE, dense_cte, resample_cte
from barwright.schemas import BARS_KEY, MINUTE_BARS, OHLCVT_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import bars as src
from barwright.sources.tables import read_table


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated one-minute bars (lazy): one current row per instrument and epoch."""
    return src.current_minute_bars(read_table(spark, data_dir, "minute_bars"))


def current_minute_bars(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Validate raw bars and write them as the keyed bar table; return the table."""
    path = table_path or f"{new_run_dir(spark, 'current-bars')}/minute_bars"
    table = KeyedTable(spark, path, OHLCVT_KEY).create(load_current_bars(spark, data_dir))
    return table.read().select(*MINUTE_BARS.fieldNames())


CURRENT_MINUTE_BARS_SQL = f"WITH {CURRENT_BARS_CTE}\nSELECT * FROM current_bars"


def bar_resample(spark: SparkSession, data_dir: str, resolution: str = "1H") -> DataFrame:
    """Current bars of every instrument resampled to ``resolution``."""
    return rs.resample(load_current_bars(spark, data_dir), resolution)


HOURLY_BARS_SQL = f"WITH {CURRENT_BARS_CTE}, {resample_cte('bars', 'current_bars', '1H')}\nSELECT * FROM bars"


def dense_bar_calendar(spark: SparkSession, data_dir: str, resolution: str = "1H") -> DataFrame:
    """Resampled bars plus every empty bucket between each instrument's first and last bar."""
    # The calendar and its rows both read the resampled bars.
    return rs.dense(bar_resample(spark, data_dir, resolution).checkpoint(), resolution)


DENSE_HOURLY_BARS_SQL = (
    f"WITH {CURRENT_BARS_CTE}, {resample_cte('bars', 'current_bars', '1H')}, {dense_cte('dense', 'bars', '1H')}\n"
    "SELECT * FROM dense"
)


def all_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars at all seven resolutions, rolled up from the one-minute level."""
    return rs.multi_resolution(load_current_bars(spark, data_dir), LABELS)


def multi_resolution_bars(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Bars at all seven resolutions, written as one table keyed by instrument, resolution, epoch."""
    path = table_path or f"{new_run_dir(spark, 'bars')}/bars"
    table = KeyedTable(spark, path, BARS_KEY, extra_partitions=("resolution",), period="month")
    table.create(all_resolution_bars(spark, data_dir))
    return table.read().select("instrument", "resolution", "epoch", "open", "high", "low", "close",
                               "volume", "trades")


def _all_resolutions_sql(final: str) -> str:
    ctes = [CURRENT_BARS_CTE] + [resample_cte(f"bars_{lb}", "current_bars", lb) for lb in LABELS]
    union = " UNION ALL ".join(f"SELECT * FROM bars_{lb}" for lb in LABELS)
    return "WITH " + ",".join(ctes) + f",\nall_bars AS ({union})\n" + final


ALL_RESOLUTION_BARS_SQL = _all_resolutions_sql("SELECT * FROM all_bars")


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and empty buckets and the longest empty run per instrument and resolution."""
    return rs.gap_report(all_resolution_bars(spark, data_dir))


BAR_GAPS_SQL = _all_resolutions_sql(""", secs AS (
  SELECT * FROM (VALUES ('1Min', 60), ('5Min', 300), ('15Min', 900), ('30Min', 1800), ('1H', 3600),
                        ('4H', 14400), ('1D', 86400)) t(resolution, seconds)
),
gaps AS (
  SELECT a.instrument, a.resolution, a.epoch, s.seconds,
         (epoch_us(a.epoch) - epoch_us(lag(a.epoch) OVER (PARTITION BY a.instrument, a.resolution ORDER BY a.epoch)))
           // (s.seconds::BIGINT * 1000000) - 1 AS gap
  FROM all_bars a JOIN secs s USING (resolution)
)
SELECT instrument, resolution, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       ((epoch_us(max(epoch)) - epoch_us(min(epoch))) // (any_value(seconds)::BIGINT * 1000000) + 1)::BIGINT AS buckets,
       count(*)::BIGINT AS observed,
       ((epoch_us(max(epoch)) - epoch_us(min(epoch))) // (any_value(seconds)::BIGINT * 1000000) + 1 - count(*))::BIGINT AS empty,
       coalesce(max(gap), 0)::BIGINT AS longest_gap
FROM gaps GROUP BY instrument, resolution
""")


def bar_gap_runs(spark: SparkSession, data_dir: str, resolution: str = "1H") -> DataFrame:
    """Every run of empty buckets between observed bars, per instrument: closures, late listings, outages."""
    return rs.gap_runs(bar_resample(spark, data_dir, resolution), resolution)


HOURLY_GAP_RUNS_SQL = f"""WITH {CURRENT_BARS_CTE}, {resample_cte('bars', 'current_bars', '1H')},
nexts AS (
  SELECT instrument, epoch, lead(epoch) OVER (PARTITION BY instrument ORDER BY epoch) AS nxt FROM bars
)
SELECT instrument, '1H' AS resolution, epoch + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       ((epoch_us(nxt) - epoch_us(epoch)) // 3600000000 - 1)::BIGINT AS buckets
FROM nexts WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(epoch) > 3600000000"""


def bar_gap_runs_classified(spark: SparkSession, data_dir: str, resolution: str = "15Min") -> DataFrame:
    """Runs of empty buckets classed as weekend, daily break or outage by the venue's trading calendar."""
    runs = rs.gap_runs(bar_resample(spark, data_dir, resolution), resolution)
    return classify_gap_runs(runs, read_table(spark, data_dir, "instrument"), read_table(spark, data_dir, "venue_session"), resolution)


CLASSIFIED_GAP_RUNS_SQL = f"""WITH {CURRENT_BARS_CTE}, {resample_cte('bars', 'current_bars', '15Min')},
nexts AS (
  SELECT instrument, epoch, lead(epoch) OVER (PARTITION BY instrument ORDER BY epoch) AS nxt FROM bars
),
runs AS (
  SELECT instrument, epoch + INTERVAL 15 MINUTE AS gap_start, nxt - INTERVAL 15 MINUTE AS gap_end
  FROM nexts WHERE nxt > epoch + INTERVAL 15 MINUTE
),
buckets AS (
  SELECT r.instrument, r.gap_start, r.gap_end, unnest(generate_series(gap_start, gap_end, INTERVAL 15 MINUTE)) AS b FROM runs r
),
marked AS (
  SELECT b.*, i.venue_id IN (SELECT venue_id FROM venue_session) AS known,
         EXISTS (SELECT 1 FROM venue_session s WHERE s.venue_id = i.venue_id AND s.weekday = isodow(b)
                 AND s.open_minute < hour(b) * 60 + minute(b) + 15 AND s.close_minute > hour(b) * 60 + minute(b)
                 AND s.close_minute > s.open_minute) AS is_open,
         NOT EXISTS (SELECT 1 FROM venue_session s WHERE s.venue_id = i.venue_id AND s.weekday = isodow(b)
                     AND s.close_minute > s.open_minute) AS closed_day
  FROM buckets b LEFT JOIN instrument i ON i.instrument_id = b.instrument
)
SELECT instrument, '15Min' AS resolution, gap_start, gap_end, count(*) AS buckets,
       CASE WHEN any_value(known) THEN count(*) FILTER (is_open) END AS open_buckets,
       CASE WHEN any_value(known) THEN CASE WHEN bool_or(is_open) THEN 'outage' WHEN bool_or(closed_day) THEN 'weekend'
                                            ELSE 'daily_break' END END AS class
FROM marked GROUP BY instrument, gap_start, gap_end"""
