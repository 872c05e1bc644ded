"""Physical-plan checks: filters reach the scan, top-N trims before the shuffle, no single-partition steps."""

import pytest

from barwright.plans import bars, series, markets, scans, volume
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_instrument_filter_reaches_scan(spark):
    p = plan(scans.instrument_history(spark, data_dir("sf0.001"), instruments=[1, 2]))
    assert "PushedFilters: [IsNotNull(instrument), In(instrument, [1,2])]" in p or "In(instrument" in p


def test_setting_scan_pushes_instrument_to_parquet(spark):
    p = plan(volume.volume_bar_setting_scan(spark, data_dir("sf0.001"), instrument=3, vpin=1))
    assert "EqualTo(instrument,3)" in p


def test_latest_bars_limit_before_shuffle(spark):
    p = plan(scans.latest_bars(spark, data_dir("sf0.001"), n=5))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [
    bars.load_current_bars,
    bars.bar_resample, bars.dense_bar_calendar, series.frac_diff_bars, markets.premium_index,
    markets.tick_minute_bars, volume.load_volume_bars, scans.trailing_bar_scan,
], ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in p


def test_resample_is_a_hash_aggregate(spark):
    p = plan(bars.bar_resample(spark, data_dir("sf0.001")))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_trade_bars_are_a_hash_aggregate(spark):
    p = plan(markets.tick_minute_bars(spark, data_dir("sf0.001")))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(markets.pair_candidates(spark, data_dir("sf0.001")))
        assert "ReadSchema: struct<instrument_id:bigint,name:string>" in p
        p = plan(scans.high_water_marks(spark, data_dir("sf0.001")))
        assert "ReadSchema: struct<instrument:bigint,ts:timestamp_ntz,price:double,size:double,trade_id:bigint>" in p \
            or "ReadSchema: struct<trade_id:bigint,instrument:bigint,ts:timestamp_ntz,price:double,size:double>" in p
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_all_levels_read_the_raw_bars_once(spark):
    assert "FileScan" not in plan(bars.all_resolution_bars(spark, data_dir("sf0.001")))
