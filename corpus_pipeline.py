"""A document corpus made ready for training, in stages that each write their result.

Documents whose language cannot be told go, one of each group of near copies stays, documents
with benchmark passages go, personal data is masked, and the rest is packed into
sequences of tokens.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_text
from quarry.llm.language import identify_languages, train_language_model
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import redact
from quarry.llm.queries import tokenizer_file
from quarry.llm.simhash import near_duplicates
from quarry.operators.joins import sized_broadcast
from quarry.operators.ranking import global_rank
from quarry.session import materialize


# A row's number is its file's number and, in the lower bits, its place in the file.
_PLACE_BITS = 40
# A text has a language if the best one is so many times as likely as chance.
ABOVE_CHANCE = 1.2


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a number of its own (``row``) that is the same in every scan.

    Ids may be missing or repeated, so stages judge and reject rows by this number.
    Rows that are not read from files are written first.
    """
    located = [F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        rows = docs.select(*located)
    except AnalysisException:
        rows = materialize(docs, "documents").select(*located)
    files = global_rank(rows.select("file").distinct(), ["file"], "number")
    row = F.shiftleft("number", _PLACE_BITS) + F.col("place")
    return rows.join(sized_broadcast(materialize(files, "files")), "file").select("doc", row.alias("row"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` but those whose number is a rejected ``doc_id``; written first, so that the join knows how many there are."""
    numbers = materialize(rejected.select(F.col("doc_id").alias("row")), "rejected")
    return rows.join(numbers, "row", "left_anti").select("doc.*")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter, and those that fit no language better than chance.

    Null and empty texts have no letter. Repeated rows are judged alike. If no document has a
    language to learn from, or all have the same, only letters count.
    """
    rows, model = _numbered(docs), train_language_model(docs)
    found = identify_languages(_texts(rows), model)
    languages = len(model.languages) if model else 0
    unclear = F.col("score") * languages < ABOVE_CHANCE if languages > 1 else F.lit(False)
    return _without(rows, found.where(~F.col("has_letters") | unclear))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the first of those with the smallest id; missing ids come last.

    Repeated rows are copies; null and empty texts are copies of each other.
    """
    rows = _numbered(docs)
    groups = near_duplicates(_texts(rows), shingle=3, radius=3).select("doc_id", "component_id")
    ids = rows.select(F.col("row").alias("doc_id"), F.col("doc.doc_id").alias("id"))
    groups = materialize(groups.join(ids, "doc_id"), "near-copies")
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _without(rows, groups.join(kept, "doc_id", "left_anti"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one.

    Null and empty texts hold none and stay; repeated rows are judged alike.
    """
    rows = _numbered(docs)
    found = find_benchmark_text(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(rows, found.where(F.size("hits") > 0))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count their characters anew.

    Null texts stay null and have no count; repeated rows stay.
    """
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048; null and empty texts take one token, repeated rows are packed each."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
