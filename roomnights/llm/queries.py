"""Queries that run each operator on a folder's full ``documents`` table with production settings and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from roomnights.llm import quality, recipe
from roomnights.llm.bwt_dedup import remove_seen_bytes
from roomnights.llm.class_lm import fit_class_model, score_documents
from roomnights.llm.decontamination import find_contamination
from roomnights.llm.documents import (
    WORD_PATTERN,
    in_fold,
    read_benchmark,
    read_documents,
)
from roomnights.llm.language_id import fit_languages, identify_languages
from roomnights.llm.mixing import select_mixture
from roomnights.llm.rlz_dedup import remove_repeated_words
from roomnights.llm.secret_scan import DETECTORS, scan_secrets
from roomnights.llm.sharding import assign_shards
from roomnights.llm.simhash import near_duplicate_groups


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sampled document and epoch in the production mixture."""
    return select_mixture(read_documents(spark, folder), recipe.MIXTURE)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    n_switches = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once in the corpus."""
    normalized_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    deduplicated_df = remove_repeated_words(read_documents(spark, folder))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and class models, holding out a tenth from training."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(0, 10)
    model = fit_class_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in ten-word windows shared with benchmark items, and which items match."""
    return find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_documents(spark, folder)
    metrics = {
        name: col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    quality_df = quality.assess_quality(
        documents, quality.plan_cascade(documents), list(metrics)
    )
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials by kind and verdict, treating sources as owners and documents as repositories."""
    base_kinds = [detector.kind for detector in DETECTORS if detector.conclusive]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_seen_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot."""
    return shard_report(read_documents(spark, folder))


def shard_report(documents: DataFrame) -> DataFrame:
    """Assign production shards. They are balanced by bytes, so ``grown_shard`` (the shard predicted after scale-out) is null."""
    return assign_shards(documents, recipe.N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
