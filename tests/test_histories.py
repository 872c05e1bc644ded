"""Version histories, order search, order flow, closures and reconciliation against SQL or a plain recomputation."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.operators import history
from barwright.operators.closures import classify_gap_runs
from barwright.operators.stationarity import order_search
from barwright.operators.volume_bars import imbalance_share
from barwright.plans import bars, keyed, markets, series, volume
from barwright.schemas import MEASURES
from barwright.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import compare_query

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_classified_gap_runs(spark, name):
    compare_query(bars.bar_gap_runs_classified(spark, data_dir(name)), data_dir(name), bars.CLASSIFIED_GAP_RUNS_SQL,
                  ["instrument", "gap_start"])


def test_gap_runs_longer_than_a_week(spark):
    # Open on weekdays from 09:00 to 10:00; 2024-01-01 is a Monday.
    sessions = spark.createDataFrame([(i, 1, d, 540, 600) for i, d in enumerate([1, 2, 3, 4, 5, 5])],
                                     "session_id long, venue_id long, weekday long, open_minute long, close_minute long")
    instruments = spark.createDataFrame([(1, "a", 1), (2, "b", 9)], "instrument_id long, name string, venue_id long")
    first = datetime(2024, 1, 1, 9)
    spans = [(1, first, 24 * 9), (1, first + timedelta(hours=1), 23), (1, first + timedelta(days=4, hours=1), 71), (2, first, 5)]
    runs = spark.createDataFrame([(i, "1H", s, s + timedelta(hours=n - 1), n) for i, s, n in spans],
                                 "instrument long, resolution string, gap_start timestamp_ntz, gap_end timestamp_ntz, buckets long")
    got = {(r["instrument"], r["buckets"]): (r["open_buckets"], r["class"]) for r in classify_gap_runs(runs, instruments, sessions, "1H").collect()}
    assert got == {(1, 216): (7, "outage"), (1, 23): (0, "daily_break"), (1, 71): (0, "weekend"), (2, 5): (None, None)}


@pytest.mark.parametrize("name", SETS)
def test_trade_bar_reconciliation(spark, name):
    compare_query(markets.trade_bar_reconciliation(spark, data_dir(name)), data_dir(name), markets.TRADE_BAR_RECONCILIATION_SQL,
                  ["instrument", "day"])


@pytest.mark.parametrize("name", SETS)
def test_order_flow_toxicity(spark, name):
    compare_query(volume.order_flow_toxicity(spark, data_dir(name)), data_dir(name), volume.ORDER_FLOW_TOXICITY_SQL,
                  ["instrument", "vpin", "epoch"], atol=1e-7)


def test_imbalance_share_by_hand_and_over_blocks(spark):
    rows = [(1, 1, datetime(2024, 1, 1, 0, i), 10.0, b, 10.0 - b, 3 * i) for i, b in enumerate([6.0, 9.0, 5.0])]
    schema = "instrument long, vpin long, epoch timestamp_ntz, volume double, buy_volume double, sell_volume double, number long"
    df = spark.createDataFrame(rows, schema)
    for chunk in (1, 2, 65536):
        got = [r["toxicity"] for r in imbalance_share(df, 2, chunk).orderBy("epoch").collect()]
        assert got == [None, 0.5, 0.4]


def test_last_volume_bar_counts_from_the_start_of_the_series(spark):
    from barwright.operators.volume_bars import bar_volume_bars
    schema = "instrument long, epoch timestamp_ntz, open double, high double, low double, close double, volume double, trades long"
    settings = spark.createDataFrame([(1, 10.0)], "vpin_id long, threshold double")

    def volumes(*given):
        rows = [(1, datetime(2024, 1, 1, 0, i), 1.0, 1.0, 1.0, 1.0, v, 1) for i, v in enumerate(given)]
        return [r["volume"] for r in bar_volume_bars(spark.createDataFrame(rows, schema), settings).orderBy("epoch").collect()]

    assert volumes(8.0, 5.0, 7.0) == [13.0, 7.0]  # 20 in all reach the second multiple of 10
    assert volumes(8.0, 5.0, 6.9) == [13.0]


def _brute_history(writes: pd.DataFrame) -> list[tuple]:
    out = []
    for key, rows in writes.groupby(["instrument", "epoch"]):
        current, number, mine = None, 0, []
        for r in rows.itertuples():
            values = tuple(None if pd.isna(getattr(r, m)) else getattr(r, m) for m in MEASURES)
            if r.act == "delete" and current is not None:
                current = None
                if mine[-1][-1] is None:
                    mine[-1][-1] = r.at
            elif r.act == "put" or (r.act == "create" and current is None) or (r.act == "update" and current is not None):
                if values != current:
                    number += 1
                    if mine and mine[-1][-1] is None:
                        mine[-1][-1] = r.at
                    mine.append([*key, number, *values, r.origin, r.at, None])
                current = values
        out += [tuple(m) for m in mine]
    return out


@pytest.mark.parametrize("name", SETS)
def test_bar_version_history(spark, name):
    d = data_dir(name)
    records, _ = keyed.load_records(spark, d)
    writes = history.all_writes(read_table(spark, d, "minute_bars"), records, keyed.load_commands(spark, d)).toPandas()
    order = ["at", "rank", "first_id", "second_id", "close", "volume", "open", "high", "low", "trades"]
    want = _brute_history(writes.sort_values(order, na_position="first", kind="stable"))
    got = keyed.bar_version_history(spark, d).toPandas()
    clean = [tuple(None if pd.isna(v) else v for v in row) for row in got.itertuples(index=False)]
    assert sorted(clean, key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])
    assert not got["valid_to"].isna().all() and got.duplicated(["instrument", "epoch", "version"]).sum() == 0


def test_order_search_agrees_with_least_squares(spark):
    d = data_dir("sf0.001")
    got = series.differencing_order_search(spark, d).toPandas()
    y = series.frac_diff_order_grid(spark, d).toPandas()
    for (inst, fdim), rows in y.groupby(["instrument", "fdim"]):
        row = got[(got["instrument"] == inst) & (got["fdim"] == fdim)].iloc[0]
        values = rows.sort_values("epoch")["close"].to_numpy()
        assert row["rows"] == len(values)
        if len(values) < 30:
            assert pd.isna(row["adf_stat"]) and not row["stationary"]
            continue
        change = np.diff(values)
        x = np.column_stack([np.ones(len(change) - 1), values[1:-1], change[:-1]])
        fit, *_ = np.linalg.lstsq(x, change[1:], rcond=None)
        miss = change[1:] - x @ fit
        error = np.sqrt(miss @ miss / (len(x) - 3) * np.linalg.inv(x.T @ x)[1, 1])
        assert np.isclose(row["adf_stat"], fit[1] / error, rtol=1e-5)
    for _, rows in got.groupby("instrument"):
        chosen = rows[rows["chosen"]]["fdim"].tolist()
        assert chosen == rows[rows["stationary"]]["fdim"].sort_values().head(1).tolist()


def test_order_search_of_constant_and_short_series(spark):
    at = [datetime(2024, 1, 1) + timedelta(hours=i) for i in range(40)]
    rows = [(1, "1H", t, 5.0) for t in at] + [(2, "1H", t, float(i % 7)) for i, t in enumerate(at[:29])]
    dense = spark.createDataFrame(rows, "instrument long, resolution string, epoch timestamp_ntz, close double")
    got = order_search(dense.withColumn("fdim", F.lit("0.1").cast("decimal(9,6)")), dense).collect()
    assert {(r["instrument"], r["rows"], r["correlation"], r["adf_stat"], r["stationary"], r["chosen"]) for r in got} == {
        (1, 40, None, None, False, False), (2, 29, None, None, False, False)}
