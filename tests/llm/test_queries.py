"""Test the production queries on the sample corpus, extended with edge-case rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from roomnights.llm import duckdb_sql, queries
from tests.llm.corpus import COLUMNS, make_edge_case_rows, split_words
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_simhash import compute_fingerprint
from tests.support import make_arrow_table, assert_same_rows, get_executed_plan, run_sql


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = data_dir / "sf0.001"
    edge_cases_by_id = {
        row[0]: row for row in make_edge_case_rows(3000) if row[0] is not None
    }
    rows = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    pq.write_table(
        make_arrow_table(COLUMNS, [*rows, *edge_cases_by_id.values()]),
        target_dir / "documents.parquet",
    )
    benchmark_items = [
        *pq.read_table(sample_dir / "benchmark.parquet").to_pylist(),
        {"item_id": 1000, "text": "ONE!"},
    ]
    pq.write_table(
        pa.Table.from_pylist(benchmark_items), target_dir / "benchmark.parquet"
    )
    return str(target_dir)


@pytest.fixture(scope="module")
def corpus(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(folder, "documents.parquet")).to_pylist()
    }


def pair_with_documents(result_df, corpus: dict[int, dict]) -> list[tuple]:
    """Pair each result row with its source document, asserting exactly one row per document."""
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    return [(row, corpus[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "name", ["repeated_words", "repeated_bytes", "benchmark_overlap"]
)
def test_exact_queries_match_duckdb_reference(spark, folder, name):
    assert_same_rows(
        getattr(queries, name)(spark, folder),
        run_sql(folder, getattr(duckdb_sql, name.upper())),
    )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, folder, corpus):
    for row, document in pair_with_documents(
        queries.simhash_groups(spark, folder), corpus
    ):
        assert (
            row.fingerprint == f"{compute_fingerprint(document['text']) % 2**64:016x}"
            and row.component_id <= row.doc_id
        )


def test_language_id_is_accurate_on_held_out_texts(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    documents_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(sample_dir / "documents.parquet").to_pylist()
    }
    pairs = pair_with_documents(
        queries.language_labels(spark, str(sample_dir)), documents_by_id
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    is_correct = [
        row.lang_pred == document["lang"] for row, document in pairs if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, folder, corpus
):
    pairs = pair_with_documents(queries.class_model_scores(spark, folder), corpus)
    assert all(
        row.n_tokens == len(split_words(document["text"])) + 1
        for row, document in pairs
    )
    assert {row.train_tokens for row, _ in pairs} == {
        sum(row.n_tokens for row, _ in pairs if not row.held_out)
    }
    assert sum(row.score - row.base_score for row, _ in pairs if row.held_out) > 0


def test_base_failed_is_consistent_with_metrics(spark, folder, corpus):
    for row, document in pair_with_documents(
        queries.quality_verdicts(spark, folder), corpus
    ):
        assert row[1:6] == compute_expected_metrics(document["text"]) and not (
            row.kept and row.base_failed
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )


def test_quality_verdicts_match_labels(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    verdicts_df = queries.quality_verdicts(spark, str(sample_dir)).where(
        ~col("base_failed")
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(str(sample_dir / "labels.parquet")), "doc_id"
    )
    pass_rates_df = labelled_df.groupBy("quality", "toxic").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {
        (quality, toxic): rate for quality, toxic, rate in pass_rates_df.collect()
    }
    assert pass_rates[1, 0] > 0.98 and pass_rates[0, 0] < 0.1
    # Many toxic samples use synthetic insults that an English blocklist cannot detect.
    assert pass_rates[1, 1] < 0.6


def test_secret_spans_and_digest_match_reference(spark, folder, corpus):
    for row, document in pair_with_documents(
        queries.secret_findings(spark, folder), corpus
    ):
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(document["text"])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    "name",
    ["quality_verdicts", "secret_findings", "shard_assignment", "source_mixture"],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, folder, name):
    plan = get_executed_plan(getattr(queries, name)(spark, folder))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
