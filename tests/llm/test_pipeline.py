"""The corpus pipeline on a few made-up documents, and every corpus job on the smallest tables."""

from __future__ import annotations

import inspect
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import queries


def test_every_stage_takes_effect(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    word = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(1, word(1)), (2, word(1)), (3, "123 456"), (4, word(4) + " " + passage), (5, word(5) + " a@b.cd"), (6, None), (7, "1 and 2")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {}
    state = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        state = stage(spark, state, str(tmp_path))
        assert state.columns == docs.columns
        left[name] = sorted(r.doc_id for r in state.collect())
    assert left == {"language": [1, 2, 4, 5, 7], "near copies": [1, 4, 5, 7], "benchmark text": [1, 5, 7], "personal data": [1, 5, 7]}
    assert {r.doc_id: r.text for r in state.collect()}[5] == word(5) + " [EMAIL]"
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 5, 7] and len({r.sequence_id for r in packed}) == 1


def test_stages_judge_rows_not_ids(spark, tmp_path):
    """Missing ids, repeated rows and different texts under one id."""
    passage = "one two three four five six seven eight nine ten eleven"
    word = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(None, word(1)), (2, word(2)), (2, word(2)), (1, word(1)), (1, word(1)),  # copies
            (None, "123 456"), (None, word(3) + " " + passage), (None, word(4)), (None, word(4)),
            (5, word(5)), (5, word(6) + " " + passage), (5, "78 9"), (5, word(7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    state, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), Counter(rows)
    for at, (stage, gone) in enumerate([
            (corpus_pipeline.keep_languages, [(None, "123 456"), (5, "78 9")]),
            (corpus_pipeline.drop_near_copies, [(None, word(1)), (1, word(1)), (2, word(2)), (None, word(4))]),
            (corpus_pipeline.drop_benchmark_text, [(None, word(3) + " " + passage), (5, word(6) + " " + passage)])]):
        stage(spark, state, str(tmp_path)).write.parquet(f"{tmp_path}/{at}")
        state = spark.read.parquet(f"{tmp_path}/{at}")
        left -= Counter(gone)
        assert Counter((r.doc_id, r.text) for r in state.collect()) == left
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed) == Counter([1, 2, None, 5, 5])


def test_other_columns_empty_tables_and_long_texts(spark, tmp_path):
    """Columns may have any name; they stay as they are."""
    names = ["row", "file", "place", "number", "doc", "n", "turn", "spans", "component_id"]
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, long_text), (2, long_text), (3, "12 3"), (4, "the other one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long"), **{n: F.lit(n) for n in names}})
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for at, (table, left) in enumerate([(docs, [1, 4]), (docs.limit(0), [])]):
        table.write.parquet(f"{tmp_path}/{at}/0")
        state = spark.read.parquet(f"{tmp_path}/{at}/0")
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, state, str(tmp_path)).write.parquet(f"{tmp_path}/{at}/{i + 1}")
            state = spark.read.parquet(f"{tmp_path}/{at}/{i + 1}")
            assert state.columns == docs.columns
        assert sorted(r.doc_id for r in state.collect()) == left
        assert all(r[n] == n for r in state.select(*names).collect() for n in names)
        assert {r.doc_id for r in corpus_pipeline.pack(spark, state, str(tmp_path)).collect()} == set(left)


def test_texts_that_fit_no_language_go(spark, tmp_path):
    """With two languages, a text that shares nothing with either is as likely one as the other."""
    rows = [(i, ("the and of " if i % 2 else "der und von ") * 9, ("en", "de")[i % 2 == 0]) for i in range(40)] + [(99, "ЖЖ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_languages(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


JOBS = [f for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and list(inspect.signature(f).parameters) == ["spark", "folder"]]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_run_on_odd_tables(spark, odd_dir, job):
    """Nulls, repeated rows and repeated keys: every row is answered."""
    if not os.path.isdir(odd_dir):
        pytest.skip("no folder of odd tables")
    rows = job(spark, odd_dir)
    name = {"nearest_neighbours": None, "archived_pages": "pages"}.get(job.__name__, "documents")
    n = rows.count()
    if name and job.__name__ != "packed_documents":
        assert n == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
    assert n > 0
