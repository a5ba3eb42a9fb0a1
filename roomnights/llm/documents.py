"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, to_json, xxhash64

from roomnights.operators.keyed import top_n_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Identifies a document even when ``doc_id`` is null or duplicated; see ``with_document_key``.
DOCUMENT_KEY = ("doc_id", "_text_hash")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test items to exclude from the corpus: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, assigned by CRC-32 of ``doc_id`` modulo ``n_folds``.

    Assignment is deterministic. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, followed by ``columns``."""
    return documents.select(
        "doc_id", xxhash64(text_or_empty()).alias(DOCUMENT_KEY[1]), *columns
    )


def lookup_documents(
    documents: DataFrame, keys_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return one full ``documents`` row per row of ``keys_df``, joined on ``DOCUMENT_KEY`` and ``extra_keys``.

    The join is null-safe. Ties are broken by the remaining columns, so the result is independent of row order.
    Deduplication and the join share one shuffle of the documents.
    """
    # Use a JSON join key: struct keys could differ in nullability, and a cast would cost a second shuffle.
    join_key = to_json(struct(*DOCUMENT_KEY, *extra_keys)).alias("_key")
    keyed_df = with_document_key(
        documents, *extra_keys, struct("*").alias("_row")
    ).select(join_key, "_row")
    deduplicated_df = top_n_per_group(
        keyed_df, ["_key"], [to_json(col("_row").dropFields("text"))], 1
    )
    return deduplicated_df.join(keys_df.select(join_key), "_key").select("_row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
