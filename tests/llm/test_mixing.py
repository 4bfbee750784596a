"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict

import pytest

from dialtally.llm import queries, queries_sql
from dialtally.llm.mixing import SourceMix, assign_round_robin_weights
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def corpus(spark, **counts):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight long"
    )


def group_by_source(report):
    groups = defaultdict(list)
    for row in report:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of the 1,000-word budget, source a would get 400 but is capped at 60. After redistribution,
    # b would get 470 but is capped at 360, which leaves 580 for c and d.
    docs_df = corpus(spark, a=2, b=12, c=50, d=36)
    groups = group_by_source(
        SourceMix.plan(docs_df, weights(spark, a=4, b=3, c=2, d=1)).report().collect()
    )
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == pytest.approx({"a": 60, "b": 360, "c": 580 * 2 / 3, "d": 580 / 3})
    sampled_words = {
        source: sum(row.taken for row in rows) for source, rows in groups.items()
    }
    assert sampled_words == {"a": 60, "b": 360, "c": 390, "d": 190}


def test_oversized_budget_respects_caps_and_skips_unweighted_sources(spark):
    mix = SourceMix.plan(
        corpus(spark, a=4, b=4, c=4), weights(spark, a=1, b=0), budget=9, max_epochs=2.5
    )
    copies = {
        source: sorted(r.copies for r in rows)
        for source, rows in group_by_source(mix.report().collect()).items()
    }
    assert copies == {"a": [2, 2, 3, 3], "b": [0] * 4, "c": [0] * 4}


def test_sample_depends_on_seed_not_partitioning(cluster_like):
    docs_df = corpus(cluster_like, a=90, b=30)
    equal_weights = weights(cluster_like, a=1, b=1)

    def sample(df, seed):
        return Counter(
            row.doc_id
            for row in SourceMix.plan(df, equal_weights, seed=seed).sample().collect()
        )

    assert sample(docs_df, 1) == sample(docs_df.repartition(5), 1) != sample(docs_df, 2)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(n, "", source) for n, source in enumerate(["é", None, "a", "Z", "a"])]
    )
    assert dict(assign_round_robin_weights(docs_df, (1, 2, 3)).collect()) == {
        "Z": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    mix = queries.build_corpus_mix(docs_df)
    report = mix.report().collect()
    sample_df = mix.sample()
    assert len(report) == len(EDGE_CASE_ROWS)
    assert {row.copies for row in report if row.doc_id in (1, 2, 3)} == {0}
    assert [row.copies for row in report if row.doc_id == 5] == [3, 3]
    assert sample_df.columns == docs_df.columns
    expected_counts = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in sample_df.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_yields_empty_sample(spark, rows):
    mix = queries.build_corpus_mix(documents(spark, rows))
    assert [(row.target, row.taken) for row in mix.report().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.sample().isEmpty()


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    sizes = report.select("doc_id", "size", "source_size").collect()
    assert_matches_sql(sizes, queries_sql.DOCUMENT_AND_SOURCE_SIZES, sample_dir)
    groups = group_by_source(report.collect()).values()
    assert sum(rows[0].target for rows in groups) == pytest.approx(
        sum(row.size for row in sizes)
    )
    for rows in groups:
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2
        assert all(row.taken <= 3 * row.size for row in rows)
