"""Archived CSV files read from a folder, cut into splits."""

import os
from contextlib import contextmanager

from pyspark.sql import functions as F

from barwright.plans import backfill
from barwright.schemas import OHLCVT_KEY
from barwright.sinks.keyed_table import KeyedTable
from barwright.sources.archive_files import read_lines
from barwright.sources.tables import read_table

from .conftest import data_dir


@contextmanager
def splits_of(spark, size):
    """Files are read in splits of ``size`` bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def test_lines_are_numbered_across_splits(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "backfill_lines")
    texts = {}
    for r in table.orderBy("file_name", "line_no").collect():
        texts.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in texts.items():
        write(scratch, name, "".join(f"{line}\n" for line in lines))
    with splits_of(spark, 3000):
        read = read_lines(spark, scratch)
        assert spark.read.option("recursiveFileLookup", "true").text(scratch).rdd.getNumPartitions() > 2 * len(texts)
        assert sorted(map(tuple, read.collect())) == sorted(tuple(r) for r in table.select("file_name", "line_no", "line").collect())


def test_odd_names_and_endings(spark, scratch):
    write(scratch, "a b+c%41.csv", "one\r\n\r\nthree")
    write(scratch, "deep/er/é.csv", "\n")
    write(scratch, "empty.csv", "")
    found = sorted(map(tuple, read_lines(spark, scratch).collect()))
    assert found == [("a b+c%41.csv", 1, "one"), ("a b+c%41.csv", 2, ""), ("a b+c%41.csv", 3, "three"), ("deep/er/é.csv", 1, "")]


def test_a_folder_is_loaded_once_and_accounted_for(spark, scratch):
    header = "epoch,instrument,open,high,low,close,volume,number"
    bar = "2024-01-01T0{}:00:00+09:00, {} ,1,2,1,{},10,3"
    write(scratch, "in/a.csv", "\n".join([header, bar.format(0, 1, 2), bar.format(0, 1, 2), "# junk", bar.format(1, 1, 2), "", header, "x,y"]) + "\n")
    write(scratch, "in/b.csv", "\n".join([header, bar.format(1, 1, 5), bar.format(2, 1, 2), bar.format(3, 1, 2), bar.format(3, "?", 2)]) + "\n")
    write(scratch, "in/c.csv", header + "\n")
    bars = KeyedTable(spark, f"{scratch}/bars", OHLCVT_KEY)
    stored = spark.createDataFrame([(1, "2024-01-01 03:00:00", 1.0, 2)], "instrument long, epoch string, open double, trades long")
    prices = [F.col("open").alias(c) for c in ("open", "high", "low", "close", "volume")]
    bars.create(stored.select("instrument", F.col("epoch").cast("timestamp_ntz").alias("epoch"), *prices, "trades"))

    def load(out):
        with splits_of(spark, 60):
            report = backfill.load_archive_folder(spark, f"{scratch}/in", bars, f"{scratch}/{out}")
            return {r["file_name"]: tuple(r)[1:6] + tuple(str(t) for t in r[6:]) for r in report.collect()}

    # The bar at 01:00 has two versions, and the one at 03:00 is stored already.
    assert load("first") == {
        "a.csv": (8, 4, 4, 2, 1, "2024-01-01 00:00:00", "2024-01-01 01:00:00"),
        "b.csv": (5, 1, 5, 1, 2, "2024-01-01 01:00:00", "2024-01-01 03:00:00"),
        "c.csv": (1, 0, None, 0, 0, "None", "None"),
    }
    assert sorted(str(r["epoch"])[11:13] for r in bars.read().collect()) == ["00", "02", "03"]
    bad = spark.read.parquet(f"{scratch}/first/quarantine").orderBy("file_name", "line_no").collect()
    assert [(r["file_name"][0], r["line_no"], r["reason"]) for r in bad] == [
        ("a", 4, "comment"), ("a", 6, "empty"), ("a", 7, "header"), ("a", 8, "field_count"), ("b", 5, "bad_instrument")]
    rejected = {str(r["epoch"])[11:13]: r["reason"] for r in spark.read.parquet(f"{scratch}/first/rejected").collect()}
    assert rejected == {"01": "conflicting_values", "03": "key_exists"}
    again = load("again")
    assert [again[f][3:5] for f in sorted(again)] == [(0, 3), (0, 3), (0, 0)] and bars.read().count() == 3
