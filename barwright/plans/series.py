"""Feature jobs: fractional differences, sample rates and mode decompositions.

The decomposition and its spectrum use the whole window of a series, so
earlier values change whenever the window grows; refresh jobs upsert them,
overwriting what an earlier run stored under the same key.  The key holds
neither ``thresh`` nor ``max_imfs`` nor the look-back, so runs with other
settings overwrite each other too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.resolution import epoch_micros
from barwright.operators import modes
from barwright.operators import resample as rs
from barwright.operators.fracdiff import DEFAULT_FDIM, DEFAULT_THRESH, frac_diff, frac_diff_weights
from barwright.operators.stationarity import order_search
from barwright.plans.bars import dense_bar_calendar, load_current_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE, dense_cte, resample_cte
from barwright.schemas import BARS_KEY, EMD, EMD_KEY, FFD_KEY, MAX_MODES, MEASURES, PRICES
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources.tables import read_table

FFD_COLUMNS = ["instrument", "resolution", "fdim", "epoch", *MEASURES]


def frac_diff_bars(spark: SparkSession, data_dir: str, resolution: str = "1H", d: float = DEFAULT_FDIM,
                   thresh: float = DEFAULT_THRESH, root: str | None = None) -> DataFrame:
    """Fractional differences of the six measures on each instrument's dense, forward-filled grid.

    The rows are upserted into the differenced table under ``root`` and returned.
    """
    rows = frac_diff(dense_bar_calendar(spark, data_dir, resolution), d, thresh).checkpoint()
    series_tables(spark, root or new_run_dir(spark, "differenced"))["ffd"].upsert(rows)
    return rows


def frac_diff_sql(resolution: str = "1H", d: float = DEFAULT_FDIM, thresh: float = DEFAULT_THRESH,
                  orders: list[float] | None = None, source: str = "current_bars",
                  extra_ctes: list[str] | None = None) -> str:
    """DuckDB statement for :func:`frac_diff_bars` (or the union over ``orders``).

    ``source`` names the CTE of one-minute bars to resample; ``extra_ctes``
    may define it on top of ``current_bars``.
    """
    ctes = [CURRENT_BARS_CTE, *(extra_ctes or []), resample_cte("bars", source, resolution),
            dense_cte("dense", "bars", resolution)]
    ffill = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY instrument ORDER BY epoch "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in PRICES
    )
    ctes.append(f"""
filled AS (
  SELECT instrument, resolution, epoch, {ffill}, volume, trades::DOUBLE AS trades,
         row_number() OVER (PARTITION BY instrument ORDER BY epoch) AS rn
  FROM dense
)""")
    parts = []
    for i, order in enumerate(orders or [d]):
        w = frac_diff_weights(order, thresh)
        k = len(w)
        wl = "[" + ", ".join(repr(float(x)) for x in w[::-1]) + "]::DOUBLE[]"
        frame = f"OVER (PARTITION BY instrument ORDER BY epoch ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
        lists = ", ".join(f"list({c}) {frame} AS {c}" for c in MEASURES)
        dots = ", ".join(f"list_dot_product({c}, {wl}) AS {c}" for c in MEASURES)
        ctes.append(f"""
windows_{i} AS (
  SELECT instrument, resolution, {order!r}::DECIMAL(9,6) AS fdim, epoch, rn, {lists}
  FROM filled
),
diff_{i} AS (
  SELECT instrument, resolution, fdim, epoch, {dots}
  FROM (SELECT * FROM windows_{i} WHERE rn >= {k})
)""")
        cond = " AND ".join(f"{c} IS NOT NULL" for c in MEASURES)
        parts.append(f"SELECT {', '.join(FFD_COLUMNS)} FROM diff_{i} WHERE {cond}")
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


HOURLY_FRAC_DIFF_SQL = frac_diff_sql()

ORDER_GRID = [round(0.1 * i, 1) for i in range(1, 11)]


def frac_diff_order_grid(spark: SparkSession, data_dir: str, orders: list[float] | None = None,
                         resolution: str = "1H", thresh: float = 1e-2) -> DataFrame:
    """Differences at several orders at once; ``fdim`` keeps them apart under one key.

    The dense grid is built once and shared by every order.
    """
    dense = dense_bar_calendar(spark, data_dir, resolution)
    orders = orders or ORDER_GRID
    return frac_diff(dense, settings=[(float(o), float(thresh)) for o in orders])


HOURLY_ORDER_GRID_SQL = frac_diff_sql(thresh=1e-2, orders=ORDER_GRID)


def differencing_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which orders make each instrument's hourly close stationary, and how much of the price they keep."""
    differenced = frac_diff_order_grid(spark, data_dir).checkpoint()
    return order_search(differenced, dense_bar_calendar(spark, data_dir, "1H"))


def sample_rate(ffd: DataFrame) -> DataFrame:
    """Rows per second of each differenced series, over its whole span."""
    g = ffd.groupBy("instrument", "resolution", "fdim").agg(
        F.count("*").alias("n"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))
    span = F.floor((epoch_micros(F.col("last_epoch")) - epoch_micros(F.col("first_epoch"))) / F.lit(1_000_000))
    return g.select(
        "instrument", "resolution", "fdim", F.col("n").cast("bigint").alias("n"), "first_epoch", "last_epoch",
        span.cast("bigint").alias("span_seconds"),
    ).withColumn("sample_rate_hz", F.try_divide(F.col("n").cast("double"), F.col("span_seconds").cast("double")))


def sample_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rate of every differenced series at the default settings."""
    return sample_rate(frac_diff_bars(spark, data_dir))


SAMPLE_RATE_SQL = (
    "WITH ffd AS (" + HOURLY_FRAC_DIFF_SQL + """)
SELECT instrument, resolution, fdim, count(*)::BIGINT AS n, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       ((epoch_us(max(epoch)) - epoch_us(min(epoch))) // 1000000)::BIGINT AS span_seconds,
       CASE WHEN epoch_us(max(epoch)) = epoch_us(min(epoch)) THEN NULL
            ELSE count(*) / ((epoch_us(max(epoch)) - epoch_us(min(epoch))) // 1000000)::DOUBLE END AS sample_rate_hz
FROM ffd GROUP BY instrument, resolution, fdim"""
)


def mode_decomposition(spark: SparkSession, data_dir: str, max_imfs: int = MAX_MODES) -> DataFrame:
    """Modes of each differenced close series, fastest first, padded to sixteen columns."""
    ffd = frac_diff_bars(spark, data_dir).checkpoint()
    return modes.decompose(ffd, max_imfs=max_imfs)


def mode_spectrum_table(spark: SparkSession, data_dir: str, max_imfs: int = MAX_MODES) -> DataFrame:
    """Modes with instantaneous frequency, amplitude and phase: the 64-column table."""
    ffd = frac_diff_bars(spark, data_dir).checkpoint()
    wide = modes.decompose(ffd, max_imfs=max_imfs, with_spectrum=True)
    return wide.select(*EMD.fieldNames())


def refresh_series(bars_r: DataFrame, resolution: str, tables: dict[str, KeyedTable], d: float = DEFAULT_FDIM,
                     thresh: float = DEFAULT_THRESH, max_imfs: int = MAX_MODES,
                     keys: tuple[str, ...] = ("instrument", "resolution")) -> DataFrame:
    """Upsert bars, differences and decompositions of ``bars_r``; return the differenced rows.

    ``bars_r`` holds observed buckets at ``resolution``.  The differenced rows
    are checkpointed once and feed both the differenced table and the
    decomposition, so the bars are never recomputed.
    """
    bars_r = bars_r.checkpoint()
    tables["bars"].upsert(bars_r.select(*tables["bars"].key, *[c for c in bars_r.columns
                                                                if c not in tables["bars"].key]))
    ffd = frac_diff(rs.dense(bars_r, resolution, keys=tuple(k for k in keys if k != "resolution")), d, thresh,
                    keys=keys).checkpoint()
    tables["ffd"].upsert_series(ffd, ffd)
    emd = modes.decompose(ffd, keys=(*keys, "fdim"), max_imfs=max_imfs, with_spectrum=True, rows=ffd.count())
    tables["emd"].upsert_series(emd.select(*keys, "fdim", "epoch", *EMD.fieldNames()[4:]), ffd)
    return ffd


def series_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The three stored feature tables under ``root``."""
    return {
        "bars": KeyedTable(spark, f"{root}/bars", BARS_KEY, extra_partitions=("resolution",), period="month"),
        "ffd": KeyedTable(spark, f"{root}/ffd", FFD_KEY, extra_partitions=("resolution",), period="month"),
        "emd": KeyedTable(spark, f"{root}/emd", EMD_KEY, extra_partitions=("resolution",), period="month"),
    }


def bars_missing(spark: SparkSession, data_dir: str, bars: DataFrame) -> DataFrame:
    """Instruments of the instrument table that have no stored bar at all."""
    inst = read_table(spark, data_dir, "instrument").select(F.col("instrument_id").alias("instrument"), "name")
    return inst.join(bars.select("instrument").distinct(), "instrument", "left_anti")


def instrument_feature_refresh(spark: SparkSession, data_dir: str, resolution: str = "1H", d: float = DEFAULT_FDIM,
                               thresh: float = DEFAULT_THRESH, max_imfs: int = MAX_MODES,
                               root: str | None = None) -> DataFrame:
    """Rebuild bars at ``resolution``, their differences and decomposition for every instrument.

    All stored history is used (no look-back).  Instruments without bars are
    written to a report and give no rows.  Running twice leaves the three
    tables unchanged, because every write is an upsert of the same rows.
    """
    root = root or new_run_dir(spark, "series")
    current = load_current_bars(spark, data_dir)
    bars_missing(spark, data_dir, current).write.mode("overwrite").parquet(f"{root}/instruments_without_bars")
    ffd = refresh_series(rs.resample(current, resolution), resolution, series_tables(spark, root), d, thresh,
                           max_imfs)
    return ffd.select(*FFD_COLUMNS)
