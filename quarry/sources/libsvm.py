"""Labelled feature vectors as LIBSVM text: 'label 1:v1 … n:vn' per line."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.flights import libsvm_line
from quarry.sources.sinks import write_lines


def read_libsvm(spark: SparkSession, path: str, n_features: int = 9) -> DataFrame:
    """(label double, features array<double>) from LIBSVM files, with a fixed feature count."""
    df = spark.read.format("libsvm").option("numFeatures", n_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features",
                 n_features: int = 9, partition_by: list[str] | None = None) -> None:
    """Write (label, features array) rows as LIBSVM text; rows to be scored may carry an id as the label."""
    lines = df.select(libsvm_line(F.col(label).cast("string"), features, n_features).alias("line"),
                      *(partition_by or []))
    write_lines(lines, path, partition_by=partition_by)
