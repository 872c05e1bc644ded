"""Volume-bar jobs over stored bars and raw trades, and the mode table over volume bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import modes
from barwright.operators import volume_bars as vb
from barwright.plans.bars import load_current_bars
from barwright.plans.markets import load_current_ticks
from barwright.plans.sql_parts import CURRENT_BARS_CTE, CURRENT_TICKS_CTE
from barwright.schemas import VOLUME_BARS, VOLUME_BARS_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources.tables import read_table

VOLUME_BAR_MODES = 9


def load_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume bars of every instrument and setting (lazy)."""
    return vb.bar_volume_bars(load_current_bars(spark, data_dir), read_table(spark, data_dir, "vpin_setting"))


def volume_bars(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Volume bars per instrument and setting, inserted into an insert-only table (stored rows win)."""
    table = KeyedTable(spark, table_path or f"{new_run_dir(spark, 'volume-bars')}/vpin_ohlcv", VOLUME_BARS_KEY,
                       period="month")
    bars = load_volume_bars(spark, data_dir).checkpoint()
    if table.exists():
        table.insert_if_absent(bars)
    else:
        table.create(bars)
    return bars


def _volume_sql(rows_cte: str, rows: str, order: str, buy: str, sell: str) -> str:
    return f"""WITH {rows_cte},
b AS (
  SELECT *, coalesce(volume, 0) AS vol,
         lag(close) OVER (PARTITION BY instrument ORDER BY {order}) AS prev_close,
         coalesce(sum(coalesce(volume, 0)::DECIMAL(38,12)) OVER (PARTITION BY instrument ORDER BY {order}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c
  FROM {rows}
),
s AS (
  SELECT b.*, v.vpin_id AS vpin, v.threshold, (c * 1000000000000)::HUGEINT // (v.threshold::DECIMAL(38,12) * 1000000000000)::HUGEINT AS bk,
         {buy} AS buy, {sell} AS sell
  FROM b, vpin_setting v
),
g AS (
  SELECT instrument, vpin, bk, max(epoch) AS epoch, first(open ORDER BY {order}) AS open, max(high) AS high,
         min(low) AS low, last(close ORDER BY {order}) AS close, sum(vol) AS volume, sum(buy) AS buy_volume,
         sum(sell) AS sell_volume, sum(trades)::DOUBLE AS trades, min(c) + sum(vol::DECIMAL(38,12)) AS reached,
         any_value(threshold) AS th
  FROM s GROUP BY instrument, vpin, bk
)
SELECT instrument, vpin::BIGINT AS vpin, epoch, open, high, low, close, volume, buy_volume, sell_volume, trades
FROM g QUALIFY bk < max(bk) OVER (PARTITION BY instrument, vpin) OR reached >= (bk + 1) * th::DECIMAL(38,12)"""


VOLUME_BARS_SQL = _volume_sql(
    CURRENT_BARS_CTE, "current_bars", "epoch",
    "CASE WHEN close > prev_close THEN vol WHEN close < prev_close THEN 0 ELSE vol / 2 END",
    "vol - CASE WHEN close > prev_close THEN vol WHEN close < prev_close THEN 0 ELSE vol / 2 END",
)


def tick_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume bars built from trades, with the true aggressor split."""
    bars = vb.trade_volume_bars(load_current_ticks(spark, data_dir), read_table(spark, data_dir, "vpin_setting"))
    return bars.select(*VOLUME_BARS.fieldNames())


TICK_VOLUME_BARS_SQL = _volume_sql(
    CURRENT_TICKS_CTE + """,
trade_rows AS (
  SELECT instrument, ts AS epoch, trade_id, price AS open, price AS high, price AS low, price AS close,
         size AS volume, 1::BIGINT AS trades, side FROM current_ticks
)""", "trade_rows", "epoch, trade_id",
    "CASE WHEN side = 'buy' THEN vol ELSE 0 END", "CASE WHEN side = 'sell' THEN vol ELSE 0 END",
)


def order_flow_toxicity(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Share of volume left unbalanced between buyers and sellers over the latest ``n`` volume bars, per bar."""
    trades = load_current_ticks(spark, data_dir)
    return vb.imbalance_share(vb.trade_volume_bars(trades, read_table(spark, data_dir, "vpin_setting")).checkpoint(), n)


ORDER_FLOW_TOXICITY_SQL = f"""WITH bars AS ({TICK_VOLUME_BARS_SQL}),
sides AS (
  SELECT *, abs(buy_volume - sell_volume) AS imbalance, row_number() OVER w AS nth FROM bars
  WINDOW w AS (PARTITION BY instrument, vpin ORDER BY epoch)
)
SELECT instrument, vpin, epoch, volume, imbalance,
       CASE WHEN nth >= 50 THEN sum(imbalance) OVER w / sum(volume) OVER w END AS toxicity
FROM sides WINDOW w AS (PARTITION BY instrument, vpin ORDER BY epoch ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""


def volume_bar_setting_scan(spark: SparkSession, data_dir: str, instrument: int = 1, vpin: int = 1) -> DataFrame:
    """All volume bars of one instrument and one setting, oldest first."""
    bars = load_volume_bars(spark, data_dir)
    return bars.where((F.col("instrument") == int(instrument)) & (F.col("vpin") == int(vpin))).orderBy("epoch")


VOLUME_BAR_SETTING_SCAN_SQL = f"SELECT * FROM ({VOLUME_BARS_SQL}) WHERE instrument = 1 AND vpin = 1 ORDER BY epoch"


def volume_bar_modes(spark: SparkSession, data_dir: str, max_imfs: int = VOLUME_BAR_MODES) -> DataFrame:
    """Nine modes of each volume-bar close series with amplitude and phase, plus the bar's prices.

    Bars without a close have no modes and do not disturb those of other bars.
    The quote columns ``ask``, ``bid`` and ``last`` have no source in the bar
    data and are NULL.
    """
    bars = load_volume_bars(spark, data_dir).checkpoint()
    wide = modes.decompose(bars.where("close IS NOT NULL"), keys=("instrument", "vpin"), value="close", max_imfs=max_imfs, with_spectrum=True)
    none = F.lit(None).cast("double")
    cols = [(F.col(f"{kind}_{i}") if f"{kind}_{i}" in wide.columns else none).alias(f"imf_{kind}_{i}")
            for kind in ("imf", "ia", "ip") for i in range(VOLUME_BAR_MODES)]
    joined = bars.join(wide, ["instrument", "vpin", "epoch"], "left")
    return joined.select("instrument", "vpin", "epoch", "volume", "trades", *cols, "open", "high", "low", "close",
                         none.alias("ask"), none.alias("bid"), none.alias("last"))
