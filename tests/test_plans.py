"""Plans keep their scans narrow: only the columns a query needs are read."""

from __future__ import annotations

import re

from quarry.operators import ranking
from quarry.plans import stats_jobs, weblog_jobs


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_click_through_rate_reads_three_columns(spark, small_dir):
    schemas = _read_schemas(weblog_jobs.click_through_rate(spark, small_dir))
    assert schemas and all(s <= {"uid", "visit_id", "action"} for s in schemas)


def test_weekday_rank_test_reads_five_columns(spark, small_dir, monkeypatch):
    """The table is read by the job that writes the value counts, so its plan is looked at as well."""
    schemas, write = [], ranking.materialize

    def looked_at(df, name):
        schemas.extend(_read_schemas(df))
        return write(df, name)

    monkeypatch.setattr(ranking, "materialize", looked_at)
    stats_jobs.mann_whitney(spark, small_dir)
    assert schemas and all(s <= {"flight_id", "origin", "dow", "dep_delay", "cancelled"} for s in schemas)
