"""Streams fed from landing folders that the tests fill file by file."""

import os
import time

import pytest

from barwright.plans import keyed, markets, volume
from barwright.plans.bars import load_current_bars
from barwright.plans.series import FFD_COLUMNS
from barwright.sources.tables import read_table, stream_table
from barwright.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

BAR_KEY = ["instrument", "epoch"]


def land(spark, df, folder, name, parts, order):
    """Write ``df`` into ``folder`` as ``parts`` files named ``name-<i>.parquet``, in ``order``."""
    import pyarrow.parquet as pq

    rows = (df.orderBy(*order) if order else df).toArrow()
    n = rows.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(rows.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def staged(spark, scratch, table, order, parts, first):
    """A landing folder holding the first ``first`` of ``parts`` files of ``table``; returns a filler."""
    src = read_table(spark, data_dir("sf0.001"), table)
    hold = os.path.join(scratch, "hold")
    live = os.path.join(scratch, "live")
    os.makedirs(hold)
    os.makedirs(live)
    paths = land(spark, src, hold, table, parts, order)

    def release(k):
        for p in paths[:k]:
            target = os.path.join(live, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
    release(first)
    return live, release


def test_feed_stream_with_restart_matches_batch_upsert(spark, scratch):
    live, release = staged(spark, scratch, "feed_messages", ["received_at", "msg_id"], 6, 2)
    root = os.path.join(scratch, "state")
    base = load_current_bars(spark, data_dir("sf0.001"))
    s1 = stream_table(spark, live, "feed_messages", max_files_per_trigger=1)
    jobs.feed_refresh_stream(spark, s1, base, root, series=False)
    release(6)
    s2 = stream_table(spark, live, "feed_messages", max_files_per_trigger=1)
    handler = jobs.feed_refresh_stream(spark, s2, base, root)
    got = handler.bars.read().select(*jobs.BAR_COLUMNS).toPandas()
    assert_same(got, duck(data_dir("sf0.001"), keyed.UPSERT_SQL), BAR_KEY)
    # The batches of the first run, which refreshed no series, are made up for.
    differenced = handler.tables["ffd"].read().select(*FFD_COLUMNS).toPandas()
    assert_same(differenced, duck(data_dir("sf0.001"), jobs.TOUCHED_SERIES_SQL), ["instrument", "epoch"], atol=1e-6)


def test_subscription_hands_each_message_once(spark, scratch):
    live, release = staged(spark, scratch, "feed_messages", ["received_at", "msg_id"], 4, 1)
    root = os.path.join(scratch, "sub")
    seen = []

    def callback(msgs, batch_id):
        seen.extend(r["msg_id"] for r in msgs.select("msg_id").collect())

    for k in (1, 4):
        release(k)
        jobs.subscribe(stream_table(spark, live, "feed_messages", 1), callback, f"{root}/ck")
    distinct = read_table(spark, data_dir("sf0.001"), "feed_messages").select("msg_id").distinct().count()
    assert len(seen) == len(set(seen)) == distinct


def test_subscription_forgets_old_messages(spark, scratch):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    seen, kept = [], []
    for ids in ([1, 2, 2, 3], [3, 4], [5], [6]):
        spark.createDataFrame([(i,) for i in ids], "msg_id long").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("msg_id long").parquet(landing)
        jobs.subscribe(stream, lambda msgs, _: seen.extend(r["msg_id"] for r in msgs.collect()), checkpoint, remember="5 seconds")
        kept.append(spark.read.format("statestore").load(checkpoint).count())
        time.sleep(11 if len(kept) == 2 else 0)
    # Ids are kept for up to twice the time, and go with the run after the one that moved time on.
    assert sorted(seen) == [1, 2, 3, 4, 5, 6] and kept[-1] == 2


def test_tick_stream_with_restart_matches_batch(spark, scratch):
    live, release = staged(spark, scratch, "ticks", [], 5, 2)
    root = os.path.join(scratch, "ticks")
    handler = jobs.TickBars(spark, root)
    jobs.run_until_caught_up(stream_table(spark, live, "ticks", 1), handler, f"{root}/ck")
    release(5)
    jobs.run_until_caught_up(stream_table(spark, live, "ticks", 1), jobs.TickBars(spark, root), f"{root}/ck")
    got = handler.bars.read().select(*jobs.BAR_COLUMNS).toPandas()
    assert_same(got, duck(data_dir("sf0.001"), markets.TICK_MINUTE_BARS_SQL), BAR_KEY)


def test_command_stream_matches_replay(spark, scratch):
    # Files are cut in an order unrelated to cmd_id, so later batches carry lower ids.
    live, release = staged(spark, scratch, "bar_commands", ["instrument", "epoch"], 4, 4)
    root = os.path.join(scratch, "cmds")
    from barwright.sinks.keyed_table import KeyedTable
    base = KeyedTable(spark, f"{root}/base", BAR_KEY).create(
        load_current_bars(spark, data_dir("sf0.001")).select(*jobs.BAR_COLUMNS))
    handler = jobs.CommandStream(spark, base, root)
    jobs.run_until_caught_up(stream_table(spark, live, "bar_commands", 1), handler, f"{root}/ck")
    got = handler.out.read().select(*jobs.BAR_COLUMNS).toPandas()
    assert_same(got, duck(data_dir("sf0.001"), keyed.COMMAND_REPLAY_SQL), BAR_KEY)


@pytest.mark.parametrize("job,sql", [
    (jobs.bar_feed_rolling_refresh, keyed.UPSERT_SQL),
    (jobs.tick_bar_stream, markets.TICK_MINUTE_BARS_SQL),
    (jobs.command_stream_apply, keyed.COMMAND_REPLAY_SQL),
], ids=["feed", "ticks", "commands"])
def test_registered_streams(spark, job, sql):
    d = data_dir("odd")
    assert_same(job(spark, d).toPandas(), duck(d, sql), BAR_KEY)


def test_subscription_summary(spark):
    d = data_dir("odd")
    got = jobs.bar_change_subscription(spark, d).toPandas()
    msgs = read_table(spark, d, "feed_messages")
    assert len(got) == got["msg_id"].nunique() == msgs.select("msg_id").distinct().count()
    recs = keyed.load_records(spark, d)[0].groupBy("msg_id").count().toPandas().set_index("msg_id")["count"]
    for _, r in got.iterrows():
        if r["records"] == r["records"]:
            assert r["records"] == recs.get(r["msg_id"], 0)


def test_touched_series_sql(spark):
    d = data_dir("odd")
    got = jobs.rolling_feature_refresh(spark, d)
    from tests.oracle import compare_query
    compare_query(got, d, jobs.TOUCHED_SERIES_SQL, ["instrument", "resolution", "fdim", "epoch"], atol=1e-6)


def test_subscription_sql(spark):
    d = data_dir("odd")
    from tests.oracle import compare_query
    compare_query(jobs.bar_change_subscription(spark, d), d, keyed.MESSAGE_SUMMARY_SQL, ["msg_id"])


def test_streams_without_input_give_empty_results(spark, scratch):
    # An empty landing folder: no micro-batch ever runs.
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert jobs.tick_bar_stream(spark, empty, root=os.path.join(scratch, "t")).count() == 0
    assert jobs.bar_change_subscription(spark, empty, root=os.path.join(scratch, "s")).count() == 0


def test_volume_bar_stream_with_late_trades_and_a_restart(spark, scratch):
    # Sorted by an id unrelated to time, so that most batches bring trades from before the ones already seen.
    from pyspark.sql import functions as F
    d = data_dir("sf0.001")
    hold, live = os.path.join(scratch, "hold"), os.path.join(scratch, "live")
    os.makedirs(hold), os.makedirs(live)
    ticks = read_table(spark, d, "ticks")
    paths = land(spark, ticks.orderBy(F.pmod("trade_id", F.lit(3)), "ts"), hold, "ticks", 4, [])
    settings = read_table(spark, d, "vpin_setting")
    root = os.path.join(scratch, "bars")
    for k in (2, 4):
        for p in paths[:k]:
            if not os.path.exists(os.path.join(live, os.path.basename(p))):
                os.link(p, os.path.join(live, os.path.basename(p)))
        handler = jobs.TickVolumeBars(spark, root, settings)
        jobs.run_until_caught_up(stream_table(spark, live, "ticks", 1), handler, f"{root}/ck")
    want = duck(d, volume.TICK_VOLUME_BARS_SQL)
    assert_same(handler.read().toPandas(), want, ["instrument", "vpin", "epoch"], atol=1e-6)
    # The last batch once more, as after a stop before its end was noted.
    handler(spark.read.schema(ticks.schema).parquet(paths[3]), 3)
    assert_same(handler.read().toPandas(), want, ["instrument", "vpin", "epoch"], atol=1e-6)
