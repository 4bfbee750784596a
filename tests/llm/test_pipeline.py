"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_toxicity import generate_toxic_text, labels

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write clean documents (60 in source a, 30 in b), toxic documents, duplicates and labels."""
    clean = [(n, generate_text(n, 100), "a" if n < 60 else "b") for n in range(90)]
    toxic = [(n, generate_toxic_text(n), "b") for n in range(100, 160)]
    duplicates = [
        (200, generate_text(60, 100), "b"),
        (201, generate_text(61, 100) + " more", "b"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, clean + toxic + duplicates).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = labels(spark, [(n, int(n >= 100)) for n in range(150)])
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    expected_upsampled = dict.fromkeys([*range(61, 90), 200], 2)
    assert {
        doc_id: n for doc_id, n in doc_counts.items() if doc_id >= 60
    } == expected_upsampled
    assert [n for doc_id, n in doc_counts.items() if doc_id < 60] == [1] * 30
    assert_contiguous_packing(pieces, 1024)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, corpus_dir, side_by_side, name):
    docs_df = make_edge_case_documents(spark)

    def run_stage(stage):
        return [
            STAGES[stage](spark, df, corpus_dir).toArrow()
            for df in (docs_df, docs_df.limit(0))
        ]

    result, empty_result = side_by_side(run_stage)
    assert (len(result) > 0, len(empty_result), empty_result.column_names) == (
        True,
        0,
        result.column_names,
    )
    assert name == "packing" or result.column_names == docs_df.columns
