from datetime import datetime, timedelta

import pandas as pd
import pytest
from barwright.plans import series
from barwright.plans.bars import load_current_bars
from tests.conftest import data_dir
from tests.oracle import assert_same

FFD_KEY = ["instrument", "resolution", "fdim", "epoch"]


def test_instrument_feature_refresh_is_idempotent(spark, scratch):
    d = data_dir("sf0.001")
    first = series.instrument_feature_refresh(spark, d, root=scratch)
    tables = series.series_tables(spark, scratch)
    before = {k: t.read().toPandas() for k, t in tables.items()}
    series.instrument_feature_refresh(spark, d, root=scratch)
    for k, t in tables.items():
        after = t.read().toPandas()
        key = t.key
        assert_same(after[before[k].columns], before[k], key, atol=0, rtol=0)
    assert first.count() == len(before["ffd"])
    emd = before["emd"]
    assert len(emd) == len(before["ffd"]) and len(emd.columns) == 4 + 64
