import numpy as np
import pytest
from pyspark.sql import functions as F
from barwright.plans import series
from tests.conftest import data_dir
from tests.oracle import compare_query

FFD_KEY = ["instrument", "resolution", "fdim", "epoch"]


def _dense(spark, values, start="2025-02-03 00:00:00"):
    rows = [(1, "1H", i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "instrument long, resolution string, i int, v double")
    ts = F.timestamp_add("HOUR", F.col("i"), F.lit(start).cast("timestamp_ntz"))
    return df.select("instrument", "resolution", ts.alias("epoch"), *[F.col("v").alias(c) for c in
                     ["open", "high", "low", "close", "volume"]], F.col("v").cast("bigint").alias("trades"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_frac_diff_bars(spark, name):
    compare_query(series.frac_diff_bars(spark, data_dir(name)), data_dir(name), series.HOURLY_FRAC_DIFF_SQL,
                  FFD_KEY, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("name", ["sf0.001"])
def test_order_grid(spark, name):
    compare_query(series.frac_diff_order_grid(spark, data_dir(name)), data_dir(name),
                  series.HOURLY_ORDER_GRID_SQL, FFD_KEY, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("name", ["sf0.001"])
def test_sample_rate(spark, name):
    compare_query(series.sample_rate_job(spark, data_dir(name)), data_dir(name), series.SAMPLE_RATE_SQL,
                  ["instrument", "resolution", "fdim"])


def test_sample_rate_whole_day(spark):
    rows = [(1, "1Min", i) for i in range(1441)]
    df = spark.createDataFrame(rows, "instrument long, resolution string, i int").select(
        "instrument", "resolution", F.lit(0.3).cast("decimal(9,6)").alias("fdim"),
        F.timestamp_add("MINUTE", F.col("i"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).alias("epoch"))
    r = series.sample_rate(df).first()
    assert r["span_seconds"] == 86400 and abs(r["sample_rate_hz"] - 1441 / 86400) < 1e-15
