"""Streaming jobs end with exactly the batch results, whatever order files
arrive in and across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.operators import bots as B
from quarry.operators import funnel as U
from quarry.plans import streaming_jobs as SJ
from quarry.sources.weblog import WEBLOG_SCHEMA
from quarry.streaming import actions

ARROW_SCHEMA = pa.schema([("uid", pa.int64()), ("visit_id", pa.string()), ("tstamp", pa.timestamp("us")),
                          ("action", pa.string()), ("campaign", pa.string()), ("query", pa.string()),
                          ("experiments", pa.list_(pa.int32()))])


def _write_files(folder, tables):
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(tables):
        pq.write_table(table, os.path.join(folder, f"weblog-{i:03d}.parquet"))
        # Distinct modification times keep the arrival order.
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"weblog-{i:03d}.parquet"), (stamp, stamp))


def _split(table, parts):
    n = table.num_rows
    bounds = [n * k // parts for k in range(parts + 1)]
    return [table.slice(bounds[k], bounds[k + 1] - bounds[k]) for k in range(parts)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _event(uid, seconds, action, visit="v", campaign=None, query=None):
    return {"uid": uid, "visit_id": f"{visit}{uid}", "tstamp": T0 + dt.timedelta(seconds=seconds),
            "action": action, "campaign": campaign, "query": query, "experiments": [1, 3]}


def _late_rows_files():
    # Made-up events. User 1 looks like a bot until an earlier 'order' arrives late;
    # user 2 becomes a bot when its landing arrives after its ad click; user 3 is
    # re-sent in full by a later file; user 4 converts only once its late landing arrives.
    first = [_event(1, 0, "landed"), _event(1, 5, "adclick"), _event(2, 8, " adclick "),
             _event(3, 0, "landed"), _event(3, 30, "adclick"),
             _event(4, 50, "order", campaign="c1", query=" shoes ")]
    second = [_event(2, 0, "landed\t"), _event(3, 0, "landed"), _event(3, 30, "adclick")]
    third = [_event(1, -100, "order"), _event(4, 10, "landed", campaign="c2", query="boots"),
             _event(4, 10, "landed", campaign="c2", query="boots")]
    return [pa.Table.from_pylist(rows, schema=ARROW_SCHEMA) for rows in (first, second, third)]


@pytest.fixture()
def fresh(tmp_path):
    return str(tmp_path)


def _batch_of(spark, folder):
    return spark.read.schema(WEBLOG_SCHEMA).parquet(f"{folder}/weblog*.parquet")


def test_streams_with_late_rows_match_batch(spark, fresh):
    src = f"{fresh}/in"
    _write_files(src, _late_rows_files())
    all_rows = _batch_of(spark, src)
    assert _rows(SJ.streaming_bot_detection(spark, src, out=f"{fresh}/bots", files_per_trigger=1)) == [(2,)]
    assert _rows(SJ.streaming_bot_detection(spark, src, out=f"{fresh}/bots2", files_per_trigger=1)) == _rows(
        B.detect_bots(all_rows))
    got = _rows(SJ.streaming_campaign_conversions(spark, src, out=f"{fresh}/conv", files_per_trigger=1))
    assert got == _rows(U.campaign_conversions(all_rows)) == [("c2", "boots", 1), ("c2", "shoes", 1)]
    counts = _rows(SJ.streaming_action_counts(spark, src, out=f"{fresh}/counts", files_per_trigger=1))
    assert counts == _rows(actions.hourly_action_counts(all_rows))
    assert sum(r[2] for r in counts) == 9  # 12 rows, of which 3 are exact copies


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, odd_dir, fresh):
    table = pq.read_table(f"{odd_dir}/weblog.parquet").cast(ARROW_SCHEMA)
    parts = _split(table, 6)
    src = f"{fresh}/in"
    _write_files(src, parts[:3])
    for job in (SJ.streaming_bot_detection, SJ.streaming_action_counts, SJ.streaming_campaign_conversions):
        job(spark, src, out=f"{fresh}/{job.__name__}", files_per_trigger=2).collect()
    for i, part in enumerate(parts[3:], start=3):
        pq.write_table(part, os.path.join(src, f"weblog-{i:03d}.parquet"))
    all_rows = _batch_of(spark, src)
    assert all_rows.count() == table.num_rows
    got = SJ.streaming_bot_detection(spark, src, out=f"{fresh}/streaming_bot_detection", files_per_trigger=2)
    assert _rows(got) == _rows(B.detect_bots(all_rows))
    got = SJ.streaming_action_counts(spark, src, out=f"{fresh}/streaming_action_counts", files_per_trigger=2)
    assert _rows(got) == _rows(actions.hourly_action_counts(all_rows))
    got = SJ.streaming_campaign_conversions(spark, src, out=f"{fresh}/streaming_campaign_conversions",
                                            files_per_trigger=2)
    assert _rows(got) == _rows(U.campaign_conversions(all_rows))


def test_compacted_log_reads_the_same(spark, odd_dir, fresh):
    from quarry.streaming.runner import compact, latest

    table = pq.read_table(f"{odd_dir}/weblog.parquet").cast(ARROW_SCHEMA)
    parts = _split(table, 4)
    src = f"{fresh}/in"
    _write_files(src, parts[:2])
    out = f"{fresh}/counts"
    SJ.streaming_action_counts(spark, src, out=out, files_per_trigger=1).collect()
    before = _rows(latest(spark, out, ["hour", "action"]))
    assert compact(spark, out, ["hour", "action"]) >= 0
    assert _rows(latest(spark, out, ["hour", "action"])) == before
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(src, f"weblog-{i:03d}.parquet"))
    got = SJ.streaming_action_counts(spark, src, out=out, files_per_trigger=1)
    assert _rows(got) == _rows(actions.hourly_action_counts(_batch_of(spark, src)))


def test_first_events_compact_to_two_per_user(spark, odd_dir, fresh):
    from quarry.streaming import bots
    from quarry.streaming.runner import compact, latest

    src, out = f"{fresh}/in", f"{fresh}/bots"
    _write_files(src, _split(pq.read_table(f"{odd_dir}/weblog.parquet").cast(ARROW_SCHEMA), 4))
    before = _rows(SJ.streaming_bot_detection(spark, src, out=out, files_per_trigger=1))
    compact(spark, out, bots.EVENT, bots.earliest)
    firsts = latest(spark, out, bots.EVENT)
    assert firsts.groupBy("uid").count().agg({"count": "max"}).first()[0] <= 2
    assert _rows(B.detect_bots(firsts)) == before
