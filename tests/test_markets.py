import pytest

from barwright.plans import markets
from tests.conftest import data_dir
from tests.oracle import compare_query

SETS = ["sf0.001", "odd"]
PREMIUM_KEY = ["spot_instrument", "futures_instrument", "resolution", "epoch"]


@pytest.mark.parametrize("name", SETS)
def test_current_ticks(spark, name):
    compare_query(markets.current_ticks(spark, data_dir(name)), data_dir(name), markets.CURRENT_TICKS_SQL,
                  ["trade_id"])


@pytest.mark.parametrize("name", SETS)
def test_tick_minute_bars(spark, name):
    compare_query(markets.tick_minute_bars(spark, data_dir(name)), data_dir(name), markets.TICK_MINUTE_BARS_SQL,
                  ["instrument", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_tick_volume_split(spark, name):
    compare_query(markets.tick_volume_split(spark, data_dir(name)), data_dir(name),
                  markets.TICK_VOLUME_SPLIT_SQL, ["instrument", "resolution", "epoch"])


@pytest.mark.parametrize("name", SETS)
def test_pair_candidates(spark, name):
    compare_query(markets.pair_candidates(spark, data_dir(name)), data_dir(name), markets.PAIR_CANDIDATES_SQL,
                  ["spot_instrument", "futures_instrument"])


@pytest.mark.parametrize("name", SETS)
def test_premium_index(spark, name):
    compare_query(markets.premium_index(spark, data_dir(name)), data_dir(name), markets.HOURLY_PREMIUM_SQL,
                  PREMIUM_KEY)


@pytest.mark.parametrize("name", ["sf0.001"])
def test_premium_all_resolutions(spark, name):
    compare_query(markets.premium_index_all_resolutions(spark, data_dir(name)), data_dir(name),
                  markets.ALL_RESOLUTION_PREMIUM_SQL, PREMIUM_KEY)


@pytest.mark.parametrize("name", SETS)
def test_tick_premium(spark, name):
    compare_query(markets.tick_premium_index(spark, data_dir(name)), data_dir(name), markets.TICK_PREMIUM_SQL,
                  PREMIUM_KEY)


@pytest.mark.parametrize("name", SETS)
def test_premium_stats(spark, name):
    compare_query(markets.premium_index_stats(spark, data_dir(name)), data_dir(name), markets.PREMIUM_STATS_SQL,
                  ["spot_instrument", "futures_instrument", "resolution"], rtol=1e-9, atol=1e-9)
