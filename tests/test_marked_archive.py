from datetime import datetime, timedelta

import pytest

from barwright.sinks.marked_archive import MarkedArchive

SCHEMA = "instrument long, epoch timestamp_ntz, close double"


def bars(spark, *rows):
    return spark.createDataFrame([(i, datetime(2024, 1, 1, 23) + timedelta(minutes=m), float(m)) for i, m in rows], SCHEMA)


def state(archive):
    return (sorted((r["instrument"], r["close"]) for r in archive.bars.read().collect()),
            {r["instrument"]: r["rows"] for r in archive.marks().collect()})


def test_syncs_add_newer_bars_and_merge_their_marks(spark, scratch):
    archive = MarkedArchive(spark, scratch).create(bars(spark, (1, 5), (1, 6)))
    stored = bars(spark, (1, 4), (1, 6), (1, 90), (2, 1))
    assert archive.sync(stored).count() == 2 and archive.sync(stored).count() == 0
    assert MarkedArchive(spark, scratch).sync(bars(spark, (1, 90), (2, 2))).count() == 1
    assert state(archive) == ([(1, 5.0), (1, 6.0), (1, 90.0), (2, 1.0), (2, 2.0)], {1: 3, 2: 2})


def test_a_sync_does_not_read_the_archive(spark, scratch, monkeypatch):
    archive = MarkedArchive(spark, scratch).create(bars(spark, (1, 5)))
    monkeypatch.setattr(archive.bars, "_all", lambda: pytest.fail("the archive was read"))
    assert archive.sync(bars(spark, (1, 6))).count() == 1


@pytest.mark.parametrize("step", ["append", "_mark"])
def test_an_interrupted_sync_counts_nothing_twice(spark, scratch, monkeypatch, step):
    archive = MarkedArchive(spark, scratch).create(bars(spark, (1, 5)))
    with monkeypatch.context() as broken:
        broken.setattr(archive.bars if step == "append" else archive, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.sync(bars(spark, (1, 6), (2, 1)))
    archive.sync(bars(spark, (1, 6), (1, 7), (2, 1)))
    assert state(archive) == ([(1, 5.0), (1, 6.0), (1, 7.0), (2, 1.0)], {1: 3, 2: 1})
    assert archive.sync(bars(spark, (1, 7), (2, 2))).count() == 1


def test_an_archive_can_start_empty(spark, scratch):
    archive = MarkedArchive(spark, scratch).create(bars(spark, (1, 5)).limit(0))
    assert archive.sync(bars(spark, (1, 6))).count() == 1 and state(archive) == ([(1, 6.0)], {1: 1})
