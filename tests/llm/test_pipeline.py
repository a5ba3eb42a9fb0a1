"""Test the corpus pipeline end to end on synthetic data with known defects."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from roomnights.llm.documents import read_documents, lookup_documents, with_document_key
from roomnights.session import checkpointed
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_row_multiset, get_executed_plan, make_dataframe, settings


def write_tables(spark, directory: Path, rows: list[tuple], benchmark_text: str) -> str:
    documents(spark, rows).write.parquet(str(directory / "documents.parquet"))
    make_dataframe(
        spark, {"item_id": "bigint", "text": "string"}, [(1, benchmark_text)]
    ).write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30, "de")
    clean_rows = [
        (doc_id, generate_text(rng, 600), "en", f"src{doc_id % 20}")
        for doc_id in range(100)
    ]
    low_quality_rows = [
        (200, "buy now " * 50, "en", "src0"),
        (201, "too short", "en", "src0"),
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "en", "src5"),
        (301, clean_rows[1][1].capitalize().replace(" ", "  ", 3), "en", "src6"),
    ]
    contaminated_rows = [
        (
            400,
            f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 200)}",
            "en",
            "src7",
        )
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            *contaminated_rows,
            *make_edge_case_rows(),
        ],
        benchmark_text,
    )

    corpus_df = original_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        corpus_df = checkpointed(stage(spark, corpus_df, input_dir))
        assert corpus_df.dtypes == original_df.dtypes and to_row_multiset(
            corpus_df, "*"
        ) <= to_row_multiset(original_df, "*")
        ids_by_stage.append(
            [row.doc_id for row in corpus_df.orderBy("doc_id").collect()]
        )
    assert ids_by_stage[0] == [
        None,
        None,
        *range(100),
        300,
        301,
        400,
        9004,
        9005,
        9005,
        9005,
    ]
    assert ids_by_stage[1] == [None, *range(100), 400, 9004, 9005, 9005]
    assert ids_by_stage[2] == [None, *range(100), 9004, 9005, 9005]
    assert 50 < len(ids_by_stage[3]) <= len(ids_by_stage[2])

    shards_df = corpus_pipeline.run(spark, input_dir)
    assert to_row_multiset(shards_df, "doc_id") == to_row_multiset(
        corpus_df, "doc_id"
    ) and len(to_row_multiset(shards_df, "shard", "slot")) == len(ids_by_stage[3])


def test_lookup_documents_shuffles_each_join_side_once(spark, data_dir):
    corpus_df = read_documents(spark, str(data_dir / "sf0.001"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            lookup_documents(corpus_df, checkpointed(with_document_key(corpus_df)))
        )
    assert plan.split("== Initial Plan ==")[0].count("Exchange") == 2


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], "an item")).count()
        == 0
    )
