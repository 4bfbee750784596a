"""Tests for bin packing with linear grouping, and for packing documents into sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import queries
from dialtally.llm.bin_plan import (
    BinRun,
    best_fit_decreasing,
    build_linear_groups,
    plan_bins,
)
from dialtally.llm.packing import split_into_pieces, pack_pieces, assemble_sequences
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents


def expected_pieces(doc_id, token_ids, capacity):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    for piece, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield doc_id, piece, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_linear_groups_have_equal_counts_and_are_keyed_by_max_length():
    groups = build_linear_groups({9: 1, 8: 4, 5: 2, 3: 2}, groups=3)
    assert {size: list(group) for size, group in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 2], [5, 1]],
        5: [[5, 1], [3, 2]],
    }


def test_best_fit_assigns_items_to_fullest_bin_with_capacity():
    runs = best_fit_decreasing(
        [BinRun(1, (5,)), BinRun(2, (7,))], {3: 1, 2: 2}, capacity=10
    )
    assert sorted(runs) == [BinRun(1, (5, 2)), BinRun(1, (7, 2)), BinRun(1, (7, 3))]


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sum(run.bins for run in best_fit_decreasing([], histogram, 1000)) == 1100
    assert (
        sum(run.bins for run in plan_bins(histogram, 1000, groups=50, small=60)) == 900
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**11)), st.integers(1, 40))
def test_every_item_is_packed_once_and_no_bin_overflows(histogram, groups):
    packed_counts = Counter()
    for num_bins, lengths in plan_bins(histogram, 64, groups, small=4):
        assert 0 < sum(lengths) <= 64
        for length in lengths:
            packed_counts[length] += num_bins
    assert packed_counts == histogram


def test_edge_case_rows_round_trip_through_packing(
    cluster_like, encoder, whole_text_ids
):
    packed_df = pack_pieces(
        split_into_pieces(make_edge_case_documents(cluster_like), encoder, 100), 100
    )
    rows = packed_df.collect()
    expected = (
        p
        for row in EDGE_CASE_ROWS
        for p in expected_pieces(row[0], whole_text_ids(row[1]), 100)
    )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert_contiguous_packing(rows, 100)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_document_at_exact_capacity_is_not_split(spark, encoder):
    docs_df = documents(
        spark, [(num_words, " a" * num_words) for num_words in (7, 8, 15)]
    )
    pieces = split_into_pieces(docs_df, encoder, 8).select("doc_id", "length").collect()
    assert sorted(pieces) == [(7, 8), (8, 1), (8, 8), (15, 8), (15, 8)]


def test_handles_empty_input_and_rejects_oversized_pieces(spark, encoder):
    assert pack_pieces(split_into_pieces(documents(spark, []), encoder, 8), 8).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_sample_corpus_packs_within_two_percent_of_optimal(
    spark, sample_dir, whole_text_ids
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
        for piece in expected_pieces(row["doc_id"], whole_text_ids(row["text"]), 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = assert_contiguous_packing(rows, 1024)
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 1024
