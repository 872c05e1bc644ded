import os
import time
from datetime import datetime, timedelta

import pytest
from barwright.session import used_shuffles_removed
from barwright.sinks import keyed_table


@pytest.fixture
def kept(monkeypatch):
    """The columns of all rows that table operations keep beside the table."""
    found, held = set(), keyed_table.held

    def noted(df):
        found.update(df.columns)
        return held(df)

    monkeypatch.setattr(keyed_table, "held", noted)
    return found


def test_shuffled_rows_leave_the_disk_with_their_query(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffled()
    with used_shuffles_removed(spark):
        assert spark.range(1000).repartition(7).groupBy("id").count().checkpoint().count() == 1000
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
