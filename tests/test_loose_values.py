"""Values that feeds and requests write in more than one way.  All of them are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F
from barwright.sources.bars import normalise_side


def test_sides_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("buy\t",), (" Sell\n",), ("b uy",), (None,)], "side string")
    assert [r[0] for r in rows.select(normalise_side(F.col("side"))).collect()] == ["buy", "sell", None, None]
