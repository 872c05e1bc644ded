import pytest

from barwright.plans import bars
from tests.conftest import data_dir
from tests.oracle import compare_query

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_current_minute_bars(spark, name):
    df = bars.current_minute_bars(spark, data_dir(name))
    compare_query(df, data_dir(name), bars.CURRENT_MINUTE_BARS_SQL, ["instrument", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_hourly_bars(spark, name):
    compare_query(bars.bar_resample(spark, data_dir(name)), data_dir(name), bars.HOURLY_BARS_SQL,
                  ["instrument", "resolution", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_dense_hourly_bars(spark, name):
    compare_query(bars.dense_bar_calendar(spark, data_dir(name)), data_dir(name), bars.DENSE_HOURLY_BARS_SQL,
                  ["instrument", "resolution", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_all_resolution_bars(spark, name):
    compare_query(bars.multi_resolution_bars(spark, data_dir(name)), data_dir(name), bars.ALL_RESOLUTION_BARS_SQL,
                  ["instrument", "resolution", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_bar_gaps(spark, name):
    compare_query(bars.bar_gap_report(spark, data_dir(name)), data_dir(name), bars.BAR_GAPS_SQL,
                  ["instrument", "resolution"])


@pytest.mark.parametrize("name", SETS)
def test_gap_runs(spark, name):
    compare_query(bars.bar_gap_runs(spark, data_dir(name)), data_dir(name), bars.HOURLY_GAP_RUNS_SQL,
                  ["instrument", "resolution", "gap_start"])


def test_gap_runs_cross_chunks(spark):
    from barwright.operators import resample as rs
    a = bars.bar_resample(spark, data_dir("sf0.001"))
    small = rs.gap_runs(a, "1H", chunk_buckets=8).orderBy("instrument", "gap_start").collect()
    big = rs.gap_runs(a, "1H").orderBy("instrument", "gap_start").collect()
    assert small == big and len(big) > 0
