import pytest

from barwright.plans import  scans
from tests.conftest import data_dir
from tests.oracle import duck, assert_same

SETS = ["sf0.001", "odd"]
BAR_KEY = ["instrument", "epoch"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job,sql", [
    (scans.instrument_history, scans.PAIR_LEGS_HISTORY_SQL),
    (scans.ordered_bar_scan, scans.ORDERED_SCAN_SQL),
    (scans.latest_bars, scans.LATEST_BARS_SQL),
    (scans.earliest_rows, scans.EARLIEST_ROWS_SQL),
], ids=["history", "ordered", "latest", "earliest"])
def test_ordered_against_sql(spark, name, job, sql):
    assert_same(job(spark, data_dir(name)).toPandas(), duck(data_dir(name), sql), [], ordered=True)
