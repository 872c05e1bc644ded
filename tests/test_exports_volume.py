import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.plans import bars, exports, volume
from barwright.sinks import exports as ex
from tests.conftest import data_dir
from tests.oracle import assert_same, compare_query, duck

SETS = ["sf0.001", "odd"]
VB_KEY = ["instrument", "vpin", "epoch"]


@pytest.mark.parametrize("name", SETS)
def test_volume_bars(spark, name):
    compare_query(volume.volume_bars(spark, data_dir(name)), data_dir(name), volume.VOLUME_BARS_SQL, VB_KEY,
                  rtol=1e-9, atol=1e-7)


@pytest.mark.parametrize("name", SETS)
def test_tick_volume_bars(spark, name):
    compare_query(volume.tick_volume_bars(spark, data_dir(name)), data_dir(name), volume.TICK_VOLUME_BARS_SQL,
                  VB_KEY, rtol=1e-9, atol=1e-7)


def test_volume_bar_setting_scan(spark):
    d = data_dir("sf0.001")
    assert_same(volume.volume_bar_setting_scan(spark, d).toPandas(), duck(d, volume.VOLUME_BAR_SETTING_SCAN_SQL),
                [], ordered=True, atol=1e-7)


def test_volume_is_conserved_and_split(spark):
    vb = volume.load_volume_bars(spark, data_dir("sf0.001")).toPandas()
    assert np.allclose(vb["buy_volume"] + vb["sell_volume"], vb["volume"])


def test_csv_round_trip(spark, scratch):
    d = data_dir("odd")
    cur = bars.load_current_bars(spark, d).drop("ingested_at")
    out = f"{scratch}/csv"
    lines = exports.bar_csv_export(spark, d, out)
    schema = "instrument long, epoch timestamp_ntz, open double, high double, low double, close double, " \
              "volume double, trades long"
    back = spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out)
    assert back.count() == cur.count() == lines.count()
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0
    epochs = [r["epoch"] for r in back.collect()]
    assert epochs == sorted(epochs)


def test_record_feed_round_trip(spark):
    d = data_dir("odd")
    cur = bars.load_current_bars(spark, d).drop("ingested_at").toPandas()
    docs = ex.record_feed(bars.load_current_bars(spark, d)).toPandas()
    parsed = pd.DataFrame([json.loads(v) for v in docs["value"]])
    assert list(parsed.columns) == ["Instrument", "Epoch", "Open", "High", "Low", "Close", "Volume", "Trades"]
    assert (parsed["Epoch"].str.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")).all()
    parsed["epoch"] = pd.to_datetime(parsed["Epoch"].str[:19])
    merged = cur.merge(parsed, left_on=["instrument", "epoch"], right_on=["Instrument", "epoch"])
    assert len(merged) == len(cur)
    for a, b in [("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"), ("volume", "Volume")]:
        x, y = merged[a].to_numpy(float), merged[b].astype(float).to_numpy()
        assert ((x == y) | (np.isnan(x) & np.isnan(y))).all()


def test_iso_ignores_session_zone(spark):
    from barwright.functions.timefmt import iso_z
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(
            iso_z(F.col("t").cast("timestamp_ntz")).alias("iso"))
        assert df.first()["iso"] == "2024-03-10T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bulk_feed_chunks(spark):
    d = data_dir("sf0.001")
    cur = bars.load_current_bars(spark, d)
    out = ex.bulk_feed(cur, chunk_size=50).toPandas()
    counts = cur.groupBy("instrument").count().toPandas().set_index("instrument")["count"]
    for inst, g in out.groupby("instrument"):
        g = g.sort_values("chunk")
        assert list(g["chunk"]) == list(range(len(g)))
        assert (g["records"].iloc[:-1] == 50).all() and 1 <= g["records"].iloc[-1] <= 50
        assert g["records"].sum() == counts[inst]
        docs = [doc for v in g["value"] for doc in json.loads(v)]
        assert [x["Epoch"] for x in docs] == sorted(x["Epoch"] for x in docs)
        assert (g["first_epoch"].iloc[1:].to_numpy() > g["last_epoch"].iloc[:-1].to_numpy()).all()
