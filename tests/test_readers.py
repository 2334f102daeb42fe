"""Readers stop on malformed lines, whatever columns a query uses; the lines are made up and damaged on purpose."""

from __future__ import annotations

import datetime

import pytest

from quarry.plans import flight_jobs
from quarry.sources.flights import FLIGHT_COLUMNS, read_flights
from quarry.sources.weblog import load_weblog, read_events

EVENT = '{"uid": %s, "visit_id": "v", "tstamp": "2026-03-02 10:00:00", "action": " landed", "query": "q", "experiments": [1, 3]}'


def _write(folder, *lines):
    (folder / "lines.txt").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_events_are_typed_and_cleaned(spark, tmp_path):
    (row,) = load_weblog(spark, _write(tmp_path, EVENT % 12345678901, "")).collect()
    assert (row.uid, row.action, row.query, row.experiments) == (12345678901, "landed", None, [1, 3])
    assert row.tstamp == datetime.datetime(2026, 3, 2, 10)


@pytest.mark.parametrize("line", [EVENT % '"x1"', '{"uid": 1, "visit_id": ', "no json"])
def test_malformed_event_stops_the_job(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILFAST"):
        read_events(spark, _write(tmp_path, EVENT % 1, line)).select("action").collect()


def test_short_flight_line_stops_the_job(spark, tmp_path):
    whole = ",".join(["1"] * len(FLIGHT_COLUMNS))
    assert read_flights(spark, _write(tmp_path, whole)).select("origin").count() == 1
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_flights(spark, _write(tmp_path, whole, "1,2024,1,1,1,900")).select("flight_id", "year").collect()


def test_training_vectors_lie_in_folders_of_origin_and_kind(spark, small_dir, tmp_path):
    lines = flight_jobs.training_vectors(spark, small_dir, f"{tmp_path}/vectors")
    written = spark.read.text(f"{tmp_path}/vectors").select("origin", "kind", "value")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lines.select("origin", "kind", "line").collect()))
