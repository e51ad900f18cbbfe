"""The email address in these documents is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermart.llm.__main__ import main
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    plain_ids,
    make_text,
)

BENCHMARK_ITEM = make_text(20, 2)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder, target):
    rows = [
        (1, make_text(80, 10).upper()),
        (2, make_text(80, 10)),
        (3, make_text(80, 10).replace(" ", "  ")),
        (4, f"{make_text(30, 11)} {BENCHMARK_ITEM}"),
        (5, f"{make_text(30, 12)} ann@example.org"),
        (6, "too short"),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder, target)
    stage_outputs = [
        spark.read.parquet(f"{target}/{name}") for name in list(STAGES)[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row.doc_id for row in docs.collect()) for docs in stage_outputs
    ]
    assert doc_ids_by_stage == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]
    expected_texts = {2: make_text(80, 10), 5: f"{make_text(30, 12)} [EMAIL]"}
    assert set(row_multiset(stage_outputs[-1], "text", "n_chars")) == {
        (t, len(t)) for t in expected_texts.values()
    }
    expected_lengths = {
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text in expected_texts.items()
    }
    assert set(row_multiset(packed_df, "doc_id", "length")) == expected_lengths


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_rules", [row for row in EDGE_CASE_ROWS if len(row[1] or "") > 100]),
        ("simhash_near_dedup", [EDGE_CASE_ROWS[n] for n in (2, 3, 6, 8, 9, 10, 11)]),
        (
            "decontamination",
            [row for row in EDGE_CASE_ROWS if row[1] != make_text(70, 2)],
        ),
        ("personal_data", EDGE_CASE_ROWS),
    ],
)
def test_stages_preserve_columns_on_edge_case_rows(
    spark, odd_docs, folder, stage, expected
):
    result_df = STAGES[stage](spark, odd_docs, folder)
    rows = row_multiset(result_df)
    assert result_df.dtypes == odd_docs.dtypes and rows <= row_multiset(odd_docs)
    assert Counter(row[:2] for row in rows.elements()) == Counter(expected)


def test_deduplicate_keeps_one_copy_of_identical_rows(spark, folder):
    docs = documents(spark, [(1, "same")] * 3 + [(None, LONG_TEXT[:999])] * 2)
    assert row_multiset(corpus_pipeline.deduplicate(spark, docs, folder), "doc_id") == {
        (1,): 1,
        (None,): 1,
    }


def test_empty_corpus_produces_empty_output(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_cli_writes_query_result(spark, small_data, target):
    main(["personal_data_report", small_data, target])
    assert spark.read.parquet(target).count() == 200
