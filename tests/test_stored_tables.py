"""Stored tables, streams over folders of part files, and exact bucket edges."""

import datetime as dt
import shutil

import pytest

from barwright.operators import volume_bars
from barwright.plans import markets, series, volume
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources.tables import read_table
from barwright.streaming import jobs

from .conftest import data_dir


def at(day, minute=0):
    return dt.datetime(2025, 2, day, 9, minute)


def test_labels_stay_text_and_creating_replaces_all(spark, scratch):
    rows = lambda day: spark.createDataFrame([(1, "1D", at(day), 2.0)], "instrument long, resolution string, epoch timestamp_ntz, close double")
    table = KeyedTable(spark, f"{scratch}/t", ["instrument", "resolution", "epoch"], extra_partitions=("resolution",))
    table.create(rows(3))
    table.upsert(rows(3))
    assert [(r["resolution"], r["epoch"]) for r in table.read().collect()] == [("1D", at(3))]
    table.create(rows(4))
    assert [r["epoch"] for r in table.read().collect()] == [at(4)]
    with pytest.raises(ValueError, match="more than once"):
        table.upsert(rows(4).unionByName(rows(4)))


def test_daily_refresh_twice_changes_nothing(spark, scratch):
    tables = series.series_tables(spark, scratch)
    seen = []
    for _ in range(2):
        series.instrument_feature_refresh(spark, data_dir("sf0.001"), resolution="1D", thresh=0.05, root=scratch)
        seen.append({k: sorted(map(str, t.read().collect())) for k, t in tables.items()})
    assert seen[0] == seen[1]
    assert {r["resolution"] for r in tables["bars"].read().select("resolution").collect()} == {"1D"}


def test_differences_and_premiums_are_stored(spark, scratch):
    for job, table in ((series.frac_diff_bars, series.series_tables(spark, scratch)["ffd"]),
                       (markets.premium_index, markets.premium_table(spark, scratch))):
        for _ in range(2):
            found = job(spark, data_dir("sf0.001"), root=scratch)
            assert sorted(map(str, table.read().select(*found.columns).collect())) == sorted(map(str, found.collect()))


def test_bucket_just_below_an_edge(spark):
    bars = spark.createDataFrame([(1, at(3, i), 1.0, 1.0, 1.0, 1.0, v, 1) for i, v in enumerate([52999.9998, 0.0001, 1.0, 1000.0])],
                                 "instrument long, epoch timestamp_ntz, open double, high double, low double, close double, volume double, trades long")
    settings = spark.createDataFrame([(1, 1000.0)], "vpin_id long, threshold double")
    # Before the bars, 0, 52999.9998, 52999.9999 and 53000.9999 units were traded: buckets 0, 52, 52 and 53.
    found = volume_bars.bar_volume_bars(bars, settings).orderBy("epoch").collect()
    assert [(r["epoch"], r["trades"]) for r in found] == [(at(3, 0), 1.0), (at(3, 2), 2.0), (at(3, 3), 1.0)]


def test_missing_close_leaves_other_modes(spark, monkeypatch):
    bars = spark.createDataFrame([(1, 1, at(3, i), 1.0, 1.0, 1.0, 1.0, None if i == 20 else float(i % 5), 1.0) for i in range(50)],
                                 "instrument long, vpin long, epoch timestamp_ntz, volume double, open double, high double, low double, close double, trades double")
    monkeypatch.setattr(volume, "load_volume_bars", lambda *_: bars)
    found = volume.volume_bar_modes(spark, "", max_imfs=4).orderBy("epoch").collect()
    assert len(found) == 50 and "imf_ip_8" in found[0]
    for i, r in enumerate(found):
        parts = [r[f"imf_imf_{k}"] for k in range(9) if r[f"imf_imf_{k}"] is not None]
        assert not parts if i == 20 else sum(parts) == pytest.approx(i % 5, abs=1e-9)


def test_stream_reads_a_folder_of_part_files(spark, scratch):
    source = data_dir("sf0.001")
    read_table(spark, source, "ticks").repartition(3).write.parquet(f"{scratch}/ticks.parquet")
    shutil.copy(f"{source}/instrument.parquet", scratch)
    streamed, batch = jobs.tick_bar_stream(spark, scratch), markets.tick_minute_bars(spark, source)
    keys = lambda df: sorted((r["instrument"], r["epoch"], r["close"], r["trades"]) for r in df.collect())
    assert keys(streamed) == keys(batch) != []
