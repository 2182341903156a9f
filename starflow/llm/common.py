"""What the text operators share: reading tables, Arrow batch size, word hashes and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.session import work_root

# Rows per Arrow batch. Texts can run to megabytes, so batches are kept short.
TEXT_ROWS_PER_BATCH = 256
WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, with Arrow batches sized for long texts."""
    size_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def size_batches(spark: SparkSession) -> None:
    """Keep the rows sent to Python workers at once few enough for long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > TEXT_ROWS_PER_BATCH:
        spark.conf.set(key, str(TEXT_ROWS_PER_BATCH))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased words of a text, in order; words are split at white space.

    NULL and blank texts give an empty array.
    """
    trimmed = F.trim(F.lower(text_or_empty(text)), F.lit(WHITE_SPACE))
    words = F.transform(F.split(trimmed, r"\s+"), lambda w: F.xxhash64(w))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(words)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
