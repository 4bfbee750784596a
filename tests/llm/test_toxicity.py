"""Tests for the block-max index and nearest-neighbor toxicity classification."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialtally.llm import queries
from dialtally.llm.block_max import BlockMaxIndex
from dialtally.llm.terms import tf_idf
from dialtally.llm.toxicity import TrainingConfig, fit_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Made-up placeholders for abusive terms.
INSULTS = ["grumbleton", "zorkface", "blargh", "dweezil"]


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    return f"{generate_text(seed, num_words)} {', '.join(rng.choices(INSULTS, k=rng.randint(1, 4)))}!"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80) if n % 4 else generate_toxic_text(n, 10 + n))
        for n in range(400)
    ]
    return fit_toxicity(
        documents(spark, rows),
        labels(spark, ((n, int(n % 4 == 0)) for n in range(400))),
    )


def test_block_max_index_matches_brute_force():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06) / 4
    vector_ids, term_ids = np.nonzero(matrix)
    index = BlockMaxIndex(vector_ids, term_ids, matrix[vector_ids, term_ids], 40)
    for query, k in zip(matrix[:150], [1, 7, 5000] * 50):
        scores = matrix @ query
        top_ids = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            top_ids.tolist(),
            scores[top_ids].tolist(),
        )


def test_tf_idf_weights_words_stems_and_catch_all_term():
    texts = pa.array(["«Blargh», BLARGH-blarghs go on", "nothing here", None])
    actual = tf_idf(
        texts, pa.array(["blargh", "bla*"]), np.array([2.0, 1.0])
    ).to_pylist()
    weights = {2: 2 * (1 + math.log(4)), 0: 2 * (1 + math.log(2)), 1: 1 + math.log(3)}
    expected = {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }
    assert {entry["term"]: entry["weight"] for entry in actual[0]} == pytest.approx(
        expected
    )
    assert actual[1:] == [[{"term": 2, "weight": 1.0}]] * 2


def test_unseen_texts_get_calibrated_scores_and_evidence(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 80))
        for n in range(1000, 1100)
    ]
    predictions = model.score(documents(spark, rows)).collect()
    assert all(row.predicted == row.doc_id % 2 for row in predictions)
    assert np.mean([(row.score - row.doc_id % 2) ** 2 for row in predictions]) < 0.01
    for row in predictions:
        assert [example.toxic for example in row.evidence] == [row.predicted] * 3
        assert all(
            example.toxic == (example.doc_id % 4 == 0) for example in row.evidence
        )
        assert row.evidence == sorted(
            row.evidence, key=lambda example: -example.similarity
        )


def test_handles_edge_case_rows(spark, model):
    toxic_suffix_text = f"{generate_text(1, LONG_TEXT_WORDS)} {' '.join(INSULTS * 3)}"
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (None, generate_toxic_text(1)), (30, toxic_suffix_text)],
        )
    )
    expected = [(row[0], 0) for row in EDGE_CASE_ROWS] + [(None, 1), (30, 1)]
    assert_same_rows(model.score(docs_df).select("doc_id", "predicted"), expected)
    clean_df = model.drop_toxic(docs_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS),
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_handles_null_unmatched_and_conflicting_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    prior_only_model = fit_toxicity(
        docs_df, labels(spark, [(None, 1), (4, None), (99, 1)])
    )
    scores = [row.score for row in prior_only_model.score(docs_df).collect()]
    assert scores == pytest.approx([1 / 3] * len(EDGE_CASE_ROWS))
    conflicting_labels_df = labels(
        spark, [(1, 0), (2, 0), (4, 0), (5, 1), (5, 0), (6, 0)]
    )
    lenient_model = fit_toxicity(
        docs_df, conflicting_labels_df, TrainingConfig(min_evidence=1)
    )
    neighbors = lenient_model.score(docs_df.filter("doc_id = 5")).first().evidence
    assert tuple(neighbors[0]) == (5, True, pytest.approx(1))
    assert [example.toxic for example in neighbors[1:]] == [False, False]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) >= 0.93
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.5

    flipped_label = F.when(queries.in_fold(0, 5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
