"""Jobs over a folder of corpus tables: each applies one operator to its whole table and returns digests of the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.conversations import repair_conversations
from quarry.llm.decontamination import find_benchmark_text
from quarry.llm.language import identify_languages, train_language_model
from quarry.llm.licenses import scan_licenses
from quarry.llm.nearest import nearest_vectors
from quarry.llm.packing import pack_documents
from quarry.llm.periodic_runs import collapse_runs
from quarry.llm.personal_data import find_personal_data
from quarry.llm.simhash import near_duplicates
from quarry.llm.substring_dedup import remove_repeated_passages
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import score_toxicity, train_toxicity_model
from quarry.llm.warc import archive_round_trip


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by their id alone; language models never learn from it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages of 50 words held by earlier documents are gone."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of each document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    starts, own = F.col("mentions.first"), F.col("mentions.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(own).alias("base_labels"), listed(F.concat(own, F.col("notices.label"))).alias("labels"), "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, counted and listed."""
    base = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(read_table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    plain, counts = of_kind(*base), [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in each document."""
    found = find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0), lambda n, r: n + r["to"] - r["from"]).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from the web archives they were written to."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def repeating_runs(docs: DataFrame) -> DataFrame:
    """Runs of each document, the one with the most periods, and digests of all runs and of the words left without repeats."""
    found = collapse_runs(docs)
    # Of equal quotients the smallest start wins, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), "best.length",
        (-F.col("best.col3")).alias("period"), F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``, with a digest of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of those that are not held out; 0.3 or more counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
