"""Tests for exact deduplication with the extendible-hash text index."""

from collections import defaultdict
from hashlib import sha256, shake_128

import pytest

from dialtally.llm import exact_dedup, queries, queries_sql
from dialtally.llm.exact_dedup import TextIndex
from dialtally.llm.hash_directory import HashDirectory
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.task_metrics import capture_task_metrics


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
                text.encode()
            ).hexdigest()


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield spark
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = HashDirectory()
    for bucket, slots in [(1, [2, 3]), (3, [2, 2, 6, 7]), (2, [4, 5, 6, 7])]:
        directory.split(bucket)
        assert (
            directory.slots.tolist()
            == slots
            == HashDirectory(set(slots)).slots.tolist()
        )


def test_hash_collisions_are_resolved_by_chaining(tiny_batches, tmp_path):
    texts = ["same"] * 100 + [generate_text(n % 60, 3) for n in range(200)]
    texts += ["Same", "same ", "é", "e\u0301"]
    rows = list(enumerate(texts))
    df = documents(tiny_batches, rows)
    index = TextIndex(tiny_batches, str(tmp_path), key_bits=2).add(df)
    assert_same_rows(index.verdicts(df), list(reference_exact_dedup(rows)))


def test_add_splits_oversized_buckets_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def add_rows(rows):
        return TextIndex(spark, str(tmp_path), bucket_bytes=4_000).add(
            documents(spark, rows)
        )

    rows = [(n, generate_text(n % 350, 10)) for n in range(400)]
    initial_buckets = add_rows(rows[:100]).bucket_folders()
    split_buckets = add_rows(rows[100:399]).bucket_folders()
    index = add_rows(rows[399:])
    assert 1 < len(initial_buckets) < len(split_buckets)
    assert len(index.bucket_folders().items() - split_buckets.items()) == 1
    unmatched_row = (500, None, 0, False, sha256(b"new").hexdigest())
    actual_df = index.verdicts(documents(spark, [*rows, (500, "new")]))
    assert_same_rows(actual_df, [*reference_exact_dedup(rows), unmatched_row])


def test_unique_texts_are_not_shuffled(spark, tmp_path):
    # Use pseudorandom hex strings, which shuffle compression can't shrink.
    rows = [(n, shake_128(str(n % 190).encode()).hexdigest(10_000)) for n in range(200)]
    df = documents(spark, rows)
    with capture_task_metrics(spark) as metrics:
        index = TextIndex(spark, str(tmp_path), bucket_bytes=2**20).add(df)
        assert_same_rows(index.verdicts(df), list(reference_exact_dedup(rows)))
        assert_same_rows(index.documents().select("doc_id", "text"), rows[10:])
    assert metrics["shuffled_bytes"] < sum(len(text) for _, text in rows) / 4


@pytest.mark.parametrize("prefix_bits", [7, 25])
def test_deduplicates_across_incremental_batches(
    spark, tmp_path, monkeypatch, prefix_bits
):
    monkeypatch.setattr(exact_dedup, "_PREFIX_BITS", prefix_bits)
    rows = []
    for first_id, seeds in [
        (500, [*range(60), 0, 1]),
        (0, range(40, 90)),
        (900, range(0, 150, 3)),
    ]:
        batch = [
            (first_id + n, generate_text(seed, 10) if seed else None)
            for n, seed in enumerate(seeds)
        ]
        index = TextIndex(spark, str(tmp_path), key_bits=9).add(documents(spark, batch))
        rows += batch
        expected = list(reference_exact_dedup(rows))
        assert_same_rows(index.verdicts(documents(spark, rows)), expected)
        expected_docs = {(keep_id, dict(rows)[keep_id]) for _, keep_id, *_ in expected}
        assert_same_rows(
            index.documents().select("doc_id", "text"), list(expected_docs)
        )


def test_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (None, "One"), (4, "One", "zines"), (30, None)]
    df = with_conflicting_columns(documents(spark, rows))
    index = TextIndex(spark, str(tmp_path), bucket_bytes=1_000).add(df)
    assert_same_rows(index.verdicts(df), list(reference_exact_dedup(rows)))
    deduped_df = index.documents()
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "source"),
        [*set(EDGE_CASE_ROWS[2:]), (30, None, "web")],
    )


def test_empty_input(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path)).add(documents(spark, []))
    assert (
        index.documents().isEmpty() and index.verdicts(documents(spark, [])).isEmpty()
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    rows = queries.exact_duplicates(spark, sample_dir).collect()
    assert_matches_sql(rows, queries_sql.EXACT_DUPLICATES, sample_dir)
