"""SQL building blocks shared by the reference SQL of the jobs.

Each job module keeps, next to its Spark code, a DuckDB statement that states
what the job returns over the raw tables (registered as views under their
own names).  The tests run both and compare.  These fragments keep the
statements consistent with each other.
"""

from __future__ import annotations

from barwright.functions.resolution import RESOLUTIONS

def nan_null(col: str) -> str:
    """NaN as NULL.  The text form is tested because DuckDB may answer ``isnan``
    from Parquet statistics that leave NaN out."""
    return f"CASE WHEN lower({col}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {col} END"


CURRENT_BARS_CTE = f"""
minute_raw AS (
  SELECT instrument, epoch,
         {nan_null('open')} AS open,
         {nan_null('high')} AS high,
         {nan_null('low')} AS low,
         {nan_null('close')} AS close,
         {nan_null('volume')} AS volume,
         trades, ingested_at
  FROM minute_bars
),
current_bars AS (
  SELECT * FROM minute_raw
  QUALIFY row_number() OVER (
    PARTITION BY instrument, epoch
    ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, trades DESC NULLS LAST) = 1
)"""

CURRENT_TICKS_CTE = """
ticks_dedup AS (
  SELECT trade_id, instrument, ts, price, size,
         CASE WHEN lower(trim(side)) IN ('buy', 'sell') THEN lower(trim(side)) END AS side
  FROM ticks
  QUALIFY row_number() OVER (PARTITION BY trade_id
                             ORDER BY ts DESC NULLS LAST, price DESC NULLS LAST, size DESC NULLS LAST) = 1
),
current_ticks AS (SELECT * FROM ticks_dedup WHERE size > 0)"""


def bucket_sql(col: str, seconds: int) -> str:
    return f"make_timestamp(epoch_us({col}) - (epoch_us({col}) % {seconds * 1_000_000}))"


def resample_cte(name: str, source: str, resolution: str, keys: str = "instrument") -> str:
    """CTE resampling ``source`` (with ``epoch``) to ``resolution``."""
    s = RESOLUTIONS[resolution]
    return f"""
{name} AS (
  SELECT {keys}, '{resolution}' AS resolution, {bucket_sql('epoch', s)} AS epoch,
         arg_min(open, epoch) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low,
         arg_max(close, epoch) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0)::DOUBLE AS volume,
         coalesce(sum(trades), 0)::BIGINT AS trades
  FROM {source}
  GROUP BY ALL
)"""


def dense_cte(name: str, bars: str, resolution: str) -> str:
    """CTE adding empty buckets between each instrument's first and last bar of ``bars``."""
    s = RESOLUTIONS[resolution]
    return f"""
{name}_span AS (
  SELECT instrument, min(epoch) AS lo, max(epoch) AS hi FROM {bars} GROUP BY instrument
),
{name}_grid AS (
  SELECT instrument, unnest(generate_series(lo, hi, INTERVAL '{s} seconds')) AS epoch FROM {name}_span
),
{name} AS (
  SELECT g.instrument, '{resolution}' AS resolution, g.epoch, b.open, b.high, b.low, b.close,
         coalesce(b.volume, 0)::DOUBLE AS volume, coalesce(b.trades, 0)::BIGINT AS trades
  FROM {name}_grid g LEFT JOIN {bars} b ON b.instrument = g.instrument AND b.epoch = g.epoch
)"""
