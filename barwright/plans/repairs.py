"""Repairing the bar history from everything that is known about each minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.repairs import best_bars
from barwright.plans.backfill import BACKFILL_LINES_CTE, load_normalised
from barwright.plans.bars import load_current_bars
from barwright.plans.keyed import BAR_COLUMNS, FEED_CTE, load_records
from barwright.plans.markets import TICK_BARS_CTE, tick_minute_bars
from barwright.plans.sql_parts import CURRENT_BARS_CTE, bucket_sql
from barwright.schemas import OHLCVT_KEY
from barwright.session import new_run_dir
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources import feed as fd


def repaired_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The best bar of every minute that the feed, stored bars, trades or archives hold, in this order.

    The bars are stored as a keyed table under ``root``, so that series can be built
    on complete prices.  Minutes without a usable bar are listed beside it.
    """
    root = root or new_run_dir(spark, "repairs")
    archived = load_normalised(spark, data_dir).withColumnRenamed("number", "trades").withColumn("preference", F.struct("line_no", "file_name"))
    best = best_bars({"feed": fd.latest_per_key(load_records(spark, data_dir)[0]), "stored": load_current_bars(spark, data_dir),
                      "trades": tick_minute_bars(spark, data_dir), "archive": archived}).checkpoint()
    best.where("NOT usable").select(*OHLCVT_KEY).write.mode("overwrite").parquet(f"{root}/unusable_minutes")
    repaired = best.where("usable").select(*BAR_COLUMNS, "origin")
    KeyedTable(spark, f"{root}/repaired_bars", OHLCVT_KEY).create(repaired)
    return repaired


REPAIRED_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}, {FEED_CTE}, {TICK_BARS_CTE}, {BACKFILL_LINES_CTE},
candidates AS (
  SELECT instrument, epoch, open, high, low, close, volume, trades, 0 AS rank, 'feed' AS origin, NULL AS line_no, NULL AS file_name FROM incoming
  UNION ALL SELECT instrument, epoch, open, high, low, close, volume, trades, 1, 'stored', NULL, NULL FROM current_bars
  UNION ALL SELECT instrument, epoch, open, high, low, close, volume, trades, 2, 'trades', NULL, NULL FROM tick_bars
  UNION ALL SELECT instrument, epoch, open, high, low, close, volume, number, 3, 'archive', line_no, file_name FROM normalised
),
usable AS (
  SELECT *, {bucket_sql('epoch', 60)} AS minute FROM candidates
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume IS NOT NULL AND trades IS NOT NULL
    AND 'nan' NOT IN (open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR, volume::VARCHAR)
)
SELECT instrument, minute AS epoch, open, high, low, close, volume, trades, origin FROM usable
WHERE instrument IS NOT NULL AND minute IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, minute ORDER BY rank, epoch, line_no DESC NULLS LAST, file_name DESC NULLS LAST) = 1"""
