"""Tolerant sums, run lists, candidate pairs and the LIBSVM round trip."""

from __future__ import annotations

import pytest
from quarry.operators.grouping import limit_groups, sum_by_key
from quarry.sources.libsvm import read_libsvm, write_libsvm


def test_sum_by_key_skips_non_integers_and_applies_minimum(spark):
    df = spark.createDataFrame([("a", "3"), ("a", "x"), ("a", "4"), ("b", "1"), ("c", None), ("c", "2.5")],
                               "k string, v string")
    assert sorted(map(tuple, sum_by_key(df, ["k"], "v").collect())) == [("a", 7), ("b", 1)]
    assert sorted(map(tuple, sum_by_key(df, ["k"], "v", min_total=2).collect())) == [("a", 7)]
    assert len(sum_by_key(df, ["k"], "v", min_total=7).collect()) == 1


def test_limit_groups_keeps_first_keys_in_text_order(spark):
    df = spark.createDataFrame([(1000, 1), (999, 2), (5, 3), (1000, 4), (20, 5)], "src long, x long")
    got = sorted(r["x"] for r in limit_groups(df, "src", 2).collect())
    # Text order: "1000" < "20" < "5" < "999".
    assert got == [1, 4, 5]


def test_libsvm_round_trip(spark, tmp_out):
    rows = [(1.0, [0.5, -1.25, 0.0, 2.0, 3.0, 0.125, 1.0, -2.0, 9.0]),
            (0.0, [0.0] * 9), (12345.0, [1.0] * 9)]  # the last label is a flight id to be scored
    df = spark.createDataFrame(rows, "label double, features array<double>")
    write_libsvm(df, f"{tmp_out}/vectors")
    back = sorted((r["label"], r["features"]) for r in read_libsvm(spark, f"{tmp_out}/vectors").collect())
    assert [b[0] for b in back] == [0.0, 1.0, 12345.0]
    for (label, feats), (want_label, want) in zip(back, sorted(rows)):
        assert label == want_label
        assert feats == pytest.approx(want)


def test_vector_files_hold_the_features(spark, small_dir):
    from quarry.plans import flight_jobs

    features = flight_jobs.flight_features(spark, small_dir).toPandas()
    got = {r.kind: r for r in flight_jobs.vector_file_check(spark, small_dir).collect()}
    for kind, rows in (("train", features[~features.scheduled]), ("score", features[features.scheduled])):
        assert got[kind].vectors == len(rows) and got[kind].means == pytest.approx([sum(c) / len(rows) for c in zip(*rows.features)], abs=1e-5)
    assert got["train"].late == features.label.sum() and got["score"].late is None
