"""A corpus ready for training, from raw documents in five stages.

Each stage takes the documents that its predecessor kept and returns those it keeps with all
their columns; the last adds the rate at which to read each document.

    run(spark, source_dir)

``source_dir`` holds the tables documents, labels and benchmark as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import decontaminate, mixing, near_dedup, quality, toxicity
from starflow.llm.common import materialized, read_table, size_batches
from starflow.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    size_batches(spark)
    model = quality.fit_quality(docs, quality.training_labels(read_table(spark, source_dir, "labels")))
    return docs.where(model.score(F.col("text")) >= quality.ACCEPT_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    size_batches(spark)
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(read_table(spark, source_dir, "labels")))
    return docs.where(model.score(F.col("text")) < toxicity.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate class.

    A row that occurs several times stays once. Documents without an id can't be told apart and stay.
    """
    size_batches(spark)
    classes = materialized(near_dedup.near_duplicate_classes(docs.select("doc_id", "text")))
    own = F.col("doc_id") == F.col("other_id")
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias("other_id"))
    kept = docs.join(copies, own, "left_anti")
    repeated = classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias("other_id")).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, own, "left_anti").union(kept.join(repeated, own, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    size_batches(spark)
    return decontaminate.without_items(docs, decontaminate.split_items(read_table(spark, source_dir, "benchmark")))


def set_rates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the rate at which to read each document, so that languages reach their target shares."""
    labelled = mixing.reviewed_languages(docs, read_table(spark, source_dir, "labels"))
    return mixing.with_rates(docs, labelled, mixing.LANGUAGE_TARGETS)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", set_rates),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
