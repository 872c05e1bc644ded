from datetime import datetime

import pytest

from barwright.plans import backfill
from barwright.schemas import BACKFILL_LINES, MINUTE_BARS

T0 = datetime(2024, 1, 1)


@pytest.fixture
def truncated_lines(spark, scratch):
    """Tables made up for the test: an archive file with lines that are cut off before their instrument or epoch."""
    lines = ["open,high,low,close,volume,number,epoch,instrument", "1,1,1,1,1,1,2024-01-01 00:03:00,1", "1", "1,1,1", "1,1,1,1,1,1,2024-01-01 00:09:00"]
    bars = [(i, T0.replace(minute=m), 2.0, 2.0, 2.0, 2.0, 1.0, 1, T0) for i in (1, 2) for m in (0, 5)]
    spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines, 1)], BACKFILL_LINES).write.parquet(f"{scratch}/backfill_lines.parquet")
    spark.createDataFrame(bars, MINUTE_BARS).write.parquet(f"{scratch}/minute_bars.parquet")
    return scratch


def test_truncated_lines_do_not_stop_a_bulk_load(spark, truncated_lines):
    loaded = backfill.backfill_bulk_load(spark, truncated_lines).collect()
    assert [(r["instrument"], r["epoch"].minute, r["close"]) for r in loaded] == [(1, 3, 1.0)]


def test_truncated_lines_do_not_stop_a_scan(spark, truncated_lines):
    newer = backfill.incremental_bar_scan(spark, truncated_lines).collect()
    assert {(r["instrument"], r["epoch"].minute) for r in newer} == {(1, 5), (2, 0), (2, 5)}
