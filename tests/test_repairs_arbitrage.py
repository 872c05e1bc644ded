from datetime import datetime, timedelta

import pytest

from barwright.operators import arbitrage
from barwright.operators.repairs import best_bars
from barwright.plans import markets, repairs
from barwright.sources.feed import decode_feed

from .conftest import data_dir
from .oracle import compare_query

START = datetime(2024, 1, 1, 9, 59)


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_jobs_match_their_sql(spark, copy):
    d = data_dir(copy)
    compare_query(markets.arbitrage_windows(spark, d), d, markets.ARBITRAGE_WINDOWS_SQL, ["spot_instrument", "futures_instrument", "first_trade_id"])
    compare_query(repairs.repaired_bars(spark, d), d, repairs.REPAIRED_BARS_SQL, ["instrument", "epoch"])


def test_windows_go_on_over_hours_and_end_without_a_fresh_spot_price(spark):
    # (seconds after START, instrument, price): 1 is the spot, 2 its perpetual.
    trades = [(0, 1, 100.0), (10, 2, 101.0), (50, 1, 100.0), (70, 2, 102.0), (110, 2, 101.0), (111, 2, 101.0),
              (3700, 1, 100.0), (3700, 2, 99.0), (3701, 2, 100.0), (3702, 2, 99.0), (3703, 1, 0.0), (3704, 2, 99.0)]
    rows = [(i, inst, START + timedelta(seconds=s), p, 1.0) for i, (s, inst, p) in enumerate(trades)]
    df = spark.createDataFrame(rows, "trade_id long, instrument long, ts timestamp_ntz, price double, size double")
    pairs = spark.createDataFrame([(1, 2)], "spot_instrument long, futures_instrument long")
    found = arbitrage.arbitrage_windows(arbitrage.trade_premiums(df, pairs), 0.1).orderBy("first_trade_id").collect()
    assert [(r["first_trade_id"], r["side"], r["trades"], r["volume"], r["peak"]) for r in found] == [
        (1, "premium", 3, 3.0, 2.0), (7, "discount", 1, 1.0, -1.0), (9, "discount", 1, 1.0, -1.0)]


def test_best_bars_take_whole_usable_bars_in_order(spark):
    schema = "instrument long, epoch timestamp_ntz, open double, high double, low double, close double, volume double, trades long"

    def bars(*rows):
        return spark.createDataFrame([(1, START + timedelta(seconds=s), p, p, p, p, v, 1) for s, p, v in rows], schema)

    best = best_bars({"a": bars((0, 0.0, 1.0), (60, 5.0, 1.0), (120, 1.0, None)), "b": bars((30, 3.0, 1.0), (10, 2.0, 1.0), (60, 4.0, 1.0)),
                      "c": bars((125, float("nan"), 1.0), (0, 9.0, 1.0))}).orderBy("epoch").collect()
    assert [(r["usable"], r["origin"], r["close"]) for r in best[:2]] == [(True, "b", 2.0), (True, "a", 5.0)]
    assert [r["usable"] for r in best] == [True, True, False] and best[0]["epoch"] == START


def test_feed_accepts_objects_and_arrays_only_and_counts_with_a_point(spark):
    record = '{"Instrument": 1, "Epoch": "2024-01-01T00:00:00Z", "Trades": %s}'  # made-up payloads
    payloads = ["7", '"x"', "null", "\n[" + record % "12.0" + "]", record % '"3"', record % "2.5"]
    df = spark.createDataFrame([(i, "c", START, p) for i, p in enumerate(payloads)], "msg_id long, channel string, received_at timestamp_ntz, payload string")
    records, quarantine = decode_feed(df)
    assert {r["msg_id"]: r["trades"] for r in records.collect()} == {3: 12, 4: 3, 5: None}
    assert {r["msg_id"] for r in quarantine.collect()} == {0, 1, 2}
