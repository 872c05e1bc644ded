"""Small hand-built inputs with known answers, and properties of the core operators."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.functions.timefmt import iso_z, wall_clock
from barwright.operators import commands as cm
from barwright.operators import resample as rs
from barwright.sinks.keyed_table import KeyedTable

BARS = "instrument long, epoch timestamp_ntz, open double, high double, low double, close double, " \
       "volume double, trades long"
T0 = dt.datetime(2024, 1, 1)


def minute(m, s=0):
    return T0 + dt.timedelta(minutes=m, seconds=s)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_resample_skips_missing_values(spark):
    # One column holding NULL at 00:01, 2 at 00:03, 3 at 00:11, resampled to 5Min.
    df = bars_df(spark, [(1, minute(1), None, None, None, None, None, None),
                         (1, minute(3), 2.0, 2.0, 2.0, 2.0, 2.0, 2),
                         (1, minute(11), 3.0, 3.0, 3.0, 3.0, 3.0, 3)])
    out = rs.dense(rs.resample(df, "5Min"), "5Min").orderBy("epoch").collect()
    assert [r["epoch"] for r in out] == [minute(0), minute(5), minute(10)]
    assert [r["open"] for r in out] == [2.0, None, 3.0]
    assert [r["high"] for r in out] == [2.0, None, 3.0]
    assert [r["volume"] for r in out] == [2.0, 0.0, 3.0]
    assert [r["trades"] for r in out] == [2, 0, 3]


def test_off_minute_bar_lands_in_its_bucket(spark):
    df = bars_df(spark, [(1, minute(0, 30), 1.0, 1.0, 1.0, 1.0, 1.0, 1), (1, minute(0), 2.0, 2.0, 2.0, 2.0, 1.0, 1)])
    out = rs.resample(df, "1Min").collect()
    assert len(out) == 1 and out[0]["open"] == 2.0 and out[0]["close"] == 1.0 and out[0]["volume"] == 2.0


def test_upsert_insert_update_semantics(spark, scratch):
    key = ["instrument", "epoch"]
    a, b, c = minute(0), minute(1), minute(2)
    stored = bars_df(spark, [(1, a, 1.0, 1.0, 1.0, 1.0, 1.0, 1), (1, b, 2.0, 2.0, 2.0, 2.0, 2.0, 2)])
    incoming = bars_df(spark, [(1, b, 9.0, 9.0, 9.0, 9.0, 9.0, 9), (1, c, 3.0, 3.0, 3.0, 3.0, 3.0, 3)])

    def closes(t):
        return {r["epoch"]: r["close"] for r in t.read().collect()}

    up = KeyedTable(spark, f"{scratch}/up", key).create(stored)
    up.upsert(incoming)
    assert closes(up) == {a: 1.0, b: 9.0, c: 3.0}
    up.upsert(incoming)
    assert closes(up) == {a: 1.0, b: 9.0, c: 3.0}
    ins = KeyedTable(spark, f"{scratch}/ins", key).create(stored)
    ins.insert_if_absent(incoming)
    assert closes(ins) == {a: 1.0, b: 2.0, c: 3.0}
    upd = cm.updates_applied(stored, incoming.withColumn("cmd_id", F.lit(1)).withColumn("action", F.lit("update")))
    assert {r["epoch"]: r["close"] for r in upd.collect()} == {b: 9.0}


def test_delete_empties_partition(spark, scratch):
    key = ["instrument", "epoch"]
    day2 = T0 + dt.timedelta(days=1)
    t = KeyedTable(spark, f"{scratch}/t", key).create(
        bars_df(spark, [(1, T0, 1.0, 1.0, 1.0, 1.0, 1.0, 1), (1, day2, 2.0, 2.0, 2.0, 2.0, 2.0, 2)]))
    t.delete_keys(bars_df(spark, [(1, day2, None, None, None, None, None, None)]))
    assert [r["epoch"] for r in t.read().collect()] == [T0]


def test_zone_is_dropped_not_applied(spark):
    df = spark.createDataFrame([("2024-01-01 09:00:00+09:00",), ("2024-01-01T09:00:00Z",), ("garbage",)], "t string")
    got = [r["e"] for r in df.select(wall_clock(F.col("t")).alias("e")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9), None]
    assert df.select(iso_z(wall_clock(F.col("t"))).alias("i")).first()["i"] == "2024-01-01T09:00:00Z"


def test_replay_follows_command_order(spark):
    cmds = "cmd_id long, action string, instrument long, epoch timestamp_ntz, open double, high double, " \
           "low double, close double, volume double, trades long"
    a = minute(0)
    stored = bars_df(spark, [(1, a, 1.0, 1.0, 1.0, 1.0, 1.0, 1)])
    c = spark.createDataFrame([
        (5, " Create", 1, a, 5.0, 5.0, 5.0, 5.0, 5.0, 5),   # after the delete: inserts
        (3, "DELETE", 1, a, None, None, None, None, None, None),
        (2, "update", 1, a, 2.0, 2.0, 2.0, 2.0, 2.0, 2),
        (7, "update", 1, a, 7.0, 7.0, 7.0, None, 7.0, 7),    # NULL close: skipped
        (8, "noop", 1, a, 8.0, 8.0, 8.0, 8.0, 8.0, 8),
    ], cmds)
    final = cm.apply_replay(stored, c).collect()
    assert len(final) == 1 and final[0]["close"] == 5.0
    _, _, skipped = cm.replay(stored, c)
    assert {r["cmd_id"]: r["reason"] for r in skipped.collect()} == {7: "null_measure", 8: "unknown_action"}


series = st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=series, gaps=st.lists(st.integers(0, 3), min_size=60, max_size=60))
def test_resample_composes(spark, values, gaps):
    t, rows = 0, []
    for v, g in zip(values, gaps):
        t += 1 + g
        rows.append((1, minute(t), v, v, v, v, abs(v) if v is not None else None, 1))
    df = bars_df(spark, rows)
    direct = rs.resample(df, "1H").drop("resolution").orderBy("epoch").collect()
    staged = rs.resample(rs.resample(df, "5Min").drop("resolution"), "1H").drop("resolution").orderBy("epoch").collect()
    plain = lambda found: [{**r.asDict(), "volume": None} for r in found]
    assert plain(direct) == plain(staged)
    # Sums of doubles depend on their order in the last digits.
    assert [r["volume"] for r in staged] == pytest.approx([r["volume"] for r in direct], rel=1e-12)
    again = rs.resample(rs.resample(df, "5Min").drop("resolution"), "5Min").drop("resolution").orderBy("epoch").collect()
    assert again == rs.resample(df, "5Min").drop("resolution").orderBy("epoch").collect()


def test_skip_first_row_is_per_file_and_opt_in(spark, scratch):
    from barwright.plans import backfill
    from tests.conftest import data_dir
    d = data_dir("sf0.001")
    full = backfill.backfill_csv_normalise(spark, d, f"{scratch}/a").toPandas()
    cut = backfill.backfill_csv_normalise(spark, d, f"{scratch}/b", skip_first_row=True).toPandas()
    per_file = full.groupby("file_name").size()
    assert len(full) - len(cut) == len(per_file)
    firsts = full.sort_values(["epoch", "line_no"]).groupby("file_name").head(1)
    assert not set(zip(firsts["file_name"], firsts["line_no"])) & set(zip(cut["file_name"], cut["line_no"]))
    lines = spark.read.text(f"{scratch}/a/bulk_csv").count()
    assert lines == len(full)


def test_volume_bar_edges_are_exact(spark):
    from barwright.operators import volume_bars as vb
    # Ten bars of 0.1 reach exactly 1.0; summed as doubles they would stop at 0.9999999999999999.
    rows = [(1, minute(m), 1.0, 1.0, 1.0, 1.0 + m, 0.1, 1) for m in range(25)]
    settings_df = spark.createDataFrame([(1, 1.0)], "vpin_id long, threshold double")
    out = vb.bar_volume_bars(bars_df(spark, rows), settings_df).orderBy("epoch").collect()
    assert [r["epoch"] for r in out] == [minute(9), minute(19)]
    assert all(abs(r["volume"] - 1.0) < 1e-12 for r in out)
    assert out[0]["buy_volume"] == pytest.approx(0.95) and out[0]["sell_volume"] == pytest.approx(0.05)


def test_running_volume_does_not_depend_on_chunking(spark):
    from barwright.operators import volume_bars as vb
    rows = [(1, T0 + dt.timedelta(minutes=7 * i), 1.0, 1.0, 1.0, 1.0, float(i % 5) + 0.25, 1) for i in range(600)]
    df = bars_df(spark, rows)
    by_day = vb.with_running_volume(df, ["epoch"], chunk="day").select("epoch", "_c").orderBy("epoch").collect()
    by_hour = vb.with_running_volume(df, ["epoch"], chunk="hour").select("epoch", "_c").orderBy("epoch").collect()
    assert by_day == by_hour
    assert by_day[-1]["_c"] == sum(r[6] for r in rows[:-1])


def test_results_do_not_depend_on_partitioning(spark):
    from barwright.plans import series
    from tests.conftest import data_dir
    d = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = series.frac_diff_bars(spark, d).orderBy("instrument", "epoch").toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = series.frac_diff_bars(spark, d).orderBy("instrument", "epoch").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(one) == len(seven) > 0
    assert np.allclose(one["close"], seven["close"], rtol=0, atol=1e-9)


def test_resolution_labels_are_case_sensitive(spark):
    from barwright.functions.resolution import label_of, seconds_col, seconds_of
    assert seconds_of("4H") == 14400 and label_of(300) == "5Min"
    with pytest.raises(ValueError):
        seconds_of("1min")
    df = spark.createDataFrame([("1Min",), ("1min",), ("2H",), (None,)], "label string")
    assert [r["s"] for r in df.select(seconds_col(F.col("label")).alias("s")).collect()] == [60, None, None, None]
