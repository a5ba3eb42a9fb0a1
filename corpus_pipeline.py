"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roomnights.llm import recipe
from roomnights.llm.decontamination import decontaminate
from roomnights.llm.documents import read_benchmark, read_documents
from roomnights.llm.mixing import mix_documents
from roomnights.llm.quality import drop_low_quality, plan_cascade
from roomnights.llm.queries import shard_report
from roomnights.llm.simhash import drop_near_duplicates
from roomnights.session import checkpointed


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return drop_low_quality(docs, plan_cascade(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps a benchmark item, since the surrounding text may contain the answer."""
    return decontaminate(docs, read_benchmark(spark, sf_dir), max_coverage=0.0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production mixture, capped at one epoch to avoid reintroducing duplicates."""
    return mix_documents(docs, replace(recipe.MIXTURE, max_epochs=1))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within it."""
    return shard_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, checkpointing each result as Parquet in the shared folder.

    Null and empty texts fail the quality rules, and the second stage removes duplicate rows. A null id,
    language or source is treated as a regular value. Long texts are not truncated, extra columns pass
    through to the last stage regardless of their names, and empty input produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
