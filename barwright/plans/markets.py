"""Trade-feed and premium jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.resolution import LABELS
from barwright.operators import arbitrage
from barwright.operators import premium as pm
from barwright.operators import resample as rs
from barwright.operators import ticks as tk
from barwright.plans.bars import all_resolution_bars, bar_resample, load_current_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE, CURRENT_TICKS_CTE, bucket_sql, resample_cte
from barwright.schemas import PREMIUM_INDEX_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import bars as src
from barwright.sources.tables import read_table


def load_current_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated trades (lazy): one row per trade id, side normalised, positive size."""
    return src.current_ticks(read_table(spark, data_dir, "ticks"))


def current_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated trades; trades with a non-positive size are written to a quarantine folder."""
    raw = read_table(spark, data_dir, "ticks")
    out_dir = out_dir or new_run_dir(spark, "ticks")
    src.quarantined_ticks(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return src.current_ticks(raw)


CURRENT_TICKS_SQL = f"WITH {CURRENT_TICKS_CTE}\nSELECT * FROM current_ticks"


def tick_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars with trade counts built from trades."""
    return tk.tick_bars(load_current_ticks(spark, data_dir), "1Min")


TICK_BARS_CTE = f"""{CURRENT_TICKS_CTE},
tick_bars AS (
  SELECT instrument, {bucket_sql('ts', 60)} AS epoch,
         arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume, count(*)::BIGINT AS trades
  FROM current_ticks GROUP BY ALL
)"""

TICK_MINUTE_BARS_SQL = f"WITH {TICK_BARS_CTE}\nSELECT * FROM tick_bars"


def trade_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and day, where stored one-minute bars and bars rebuilt from trades differ."""
    return tk.reconcile(load_current_bars(spark, data_dir), tick_minute_bars(spark, data_dir))


TRADE_BAR_RECONCILIATION_SQL = f"""WITH {CURRENT_BARS_CTE}, {TICK_BARS_CTE},
sides AS (
  SELECT coalesce(s.instrument, t.instrument) AS instrument, coalesce(s.epoch, t.epoch) AS epoch,
         s.epoch IS NOT NULL AS stored, t.epoch IS NOT NULL AS rebuilt, s.volume AS bar_volume, t.volume AS trade_volume,
         CASE WHEN t.close <> 0 THEN abs(s.close - t.close) / t.close END AS deviation
  FROM current_bars s FULL JOIN tick_bars t ON s.instrument = t.instrument AND s.epoch = t.epoch
)
SELECT instrument, epoch::DATE AS day, count(*) FILTER (stored AND rebuilt) AS matched,
       count(*) FILTER (NOT rebuilt) AS bars_only, count(*) FILTER (NOT stored) AS trades_only,
       max(deviation) AS max_deviation, arg_max(epoch, (deviation, -epoch_us(epoch))) FILTER (deviation IS NOT NULL) AS worst_epoch,
       coalesce(sum(bar_volume) FILTER (stored AND rebuilt), 0) AS bar_volume,
       coalesce(sum(trade_volume) FILTER (stored AND rebuilt), 0) AS trade_volume
FROM sides WHERE instrument IN (SELECT instrument FROM tick_bars) GROUP BY ALL"""


def tick_volume_split(spark: SparkSession, data_dir: str, resolution: str = "1Min") -> DataFrame:
    """Buyer- and seller-initiated volume per instrument and bar."""
    return tk.volume_split(load_current_ticks(spark, data_dir), resolution)


TICK_VOLUME_SPLIT_SQL = f"""WITH {CURRENT_TICKS_CTE}
SELECT instrument, '1Min' AS resolution, {bucket_sql('ts', 60)} AS epoch, sum(size) AS volume,
       coalesce(sum(size) FILTER (WHERE side = 'buy'), 0) AS buy_volume,
       coalesce(sum(size) FILTER (WHERE side = 'sell'), 0) AS sell_volume,
       coalesce(sum(size) FILTER (WHERE side IS NULL), 0) AS unknown_volume,
       count(*)::BIGINT AS trades
FROM current_ticks GROUP BY ALL"""


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot/perpetual pairs passing the name test."""
    return pm.pair_candidates(read_table(spark, data_dir, "instrument"))


PAIRS_CTE = """
pairs AS (
  SELECT s.instrument_id AS spot_instrument, s.name AS spot_name,
         f.instrument_id AS futures_instrument, f.name AS futures_name,
         f.name = s.name || '.P' AS exact_match
  FROM instrument s JOIN instrument f
    ON f.name LIKE '%.P' AND s.name NOT LIKE '%.P' AND starts_with(f.name, s.name)
       AND f.instrument_id <> s.instrument_id
)"""

PAIR_CANDIDATES_SQL = f"WITH {PAIRS_CTE}\nSELECT * FROM pairs"


def _premium_sql(bars_cte: str, bars: str) -> str:
    return f"""WITH {bars_cte}, {PAIRS_CTE}
SELECT p.spot_instrument, p.futures_instrument, s.resolution, s.epoch,
       (f.close - s.close) / s.close * 100 AS premium_index
FROM pairs p
JOIN {bars} s ON s.instrument = p.spot_instrument
JOIN {bars} f ON f.instrument = p.futures_instrument AND f.epoch = s.epoch AND f.resolution = s.resolution
WHERE s.close IS NOT NULL AND s.close <> 0 AND f.close IS NOT NULL"""


def premium_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/premium_index", PREMIUM_INDEX_KEY, extra_partitions=("resolution",),
                      period="month")


def premium_index(spark: SparkSession, data_dir: str, resolution: str = "1H", root: str | None = None) -> DataFrame:
    """Premium index of every valid pair at ``resolution``, upserted into the premium table under ``root``."""
    rows = pm.premium_index(bar_resample(spark, data_dir, resolution), pair_candidates(spark, data_dir)).checkpoint()
    premium_table(spark, root or new_run_dir(spark, "premium")).upsert(rows)
    return rows


HOURLY_PREMIUM_SQL = _premium_sql(f"{CURRENT_BARS_CTE}, {resample_cte('bars', 'current_bars', '1H')}", "bars")


def premium_index_all_resolutions(spark: SparkSession, data_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Premium index of every valid pair at all seven resolutions in one job.

    ``bars`` may give the bars at all resolutions if the caller has them already.
    """
    if bars is None:
        # Both legs read the bars.
        bars = all_resolution_bars(spark, data_dir).checkpoint()
    return pm.premium_index(bars, pair_candidates(spark, data_dir))


ALL_RESOLUTION_PREMIUM_SQL = _premium_sql(
    ",".join([CURRENT_BARS_CTE] + [resample_cte(f"bars_{lb}", "current_bars", lb) for lb in LABELS])
    + ",\nall_bars AS (" + " UNION ALL ".join(f"SELECT * FROM bars_{lb}" for lb in LABELS) + ")",
    "all_bars",
)


def tick_premium_index(spark: SparkSession, data_dir: str, resolution: str = "5Min") -> DataFrame:
    """Premium index from bars built out of raw trades."""
    bars = rs.resample(tick_minute_bars(spark, data_dir), resolution)
    return pm.premium_index(bars, pair_candidates(spark, data_dir))


TICK_PREMIUM_SQL = _premium_sql(f"{TICK_BARS_CTE}, {resample_cte('bars', 'tick_bars', '5Min')}", "bars")


def arbitrage_windows(spark: SparkSession, data_dir: str, least: float = 0.1) -> DataFrame:
    """Stretches of trades in which a perpetual is ``least`` percent or more away from its spot."""
    premiums = arbitrage.trade_premiums(load_current_ticks(spark, data_dir), pair_candidates(spark, data_dir).where("exact_match"))
    return arbitrage.arbitrage_windows(premiums, least)


ARBITRAGE_WINDOWS_SQL = f"""WITH {CURRENT_TICKS_CTE}, {PAIRS_CTE},
exact AS (SELECT DISTINCT spot_instrument, futures_instrument FROM pairs WHERE exact_match),
spots AS (
  SELECT instrument, ts, price FROM current_ticks WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY trade_id DESC) = 1
),
perpetuals AS (SELECT e.*, t.trade_id, t.ts, t.price, t.size FROM exact e JOIN current_ticks t ON t.instrument = e.futures_instrument),
judged AS (
  SELECT p.*, CASE WHEN s.price > 0 AND p.ts - s.ts <= INTERVAL 60 SECONDS THEN (p.price - s.price) / s.price * 100 END AS premium
  FROM perpetuals p ASOF LEFT JOIN spots s ON s.instrument = p.spot_instrument AND p.ts >= s.ts
),
sided AS (
  SELECT *, CASE WHEN premium >= 0.1 THEN 'premium' WHEN premium <= -0.1 THEN 'discount' ELSE 'none' END AS side FROM judged
),
turns AS (
  SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY spot_instrument, futures_instrument ORDER BY ts, trade_id) AS turn FROM sided
),
runs AS (
  SELECT *, count(*) FILTER (turn) OVER (PARTITION BY spot_instrument, futures_instrument ORDER BY ts, trade_id) AS run FROM turns
)
SELECT spot_instrument, futures_instrument, arg_min(trade_id, (ts, trade_id)) AS first_trade_id, min(ts) AS start_ts, max(ts) AS end_ts,
       side, count(*) AS trades, sum(size) AS volume, arg_max(premium, abs(premium)) AS peak
FROM runs WHERE side <> 'none' GROUP BY spot_instrument, futures_instrument, run, side"""


def premium_index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the premium index per valid pair at every resolution: level, spread and extremes."""
    return pm.premium_stats(premium_index_all_resolutions(spark, data_dir))


PREMIUM_STATS_SQL = "WITH premium AS (" + ALL_RESOLUTION_PREMIUM_SQL + """)
SELECT spot_instrument, futures_instrument, resolution, count(*)::BIGINT AS buckets, min(epoch) AS first_epoch,
       max(epoch) AS last_epoch, avg(premium_index) AS mean_premium, stddev_samp(premium_index) AS std_premium,
       min(premium_index) AS min_premium, max(premium_index) AS max_premium
FROM premium GROUP BY ALL"""
