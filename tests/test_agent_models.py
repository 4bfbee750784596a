"""Tests for login linking (connected components), agent segmentation and commitment prediction."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtally.operators import components, segments
from dialtally.operators.commitment_model import predict_commitments
from dialtally.operators.components import find_component_roots
from dialtally.plans import agent_models, conformed
from tests import builders as build
from tests.comparison import assert_same_rows


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize("broadcast_bytes", [components.BROADCAST_BYTES, 0])
def test_components_match_reference_for_chains_hubs_loops_and_random_edges(
    cluster_like, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(components, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(200)]
    edges += list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False))
    edges += [(2999, node) for node in range(2000, 2300)] + [
        (7000, 7000),
        (1, 0),
        (0, 1),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    roots_df = find_component_roots(cluster_like.createDataFrame(edges, "a int, b int"))
    assert_same_rows(roots_df, reference_connected_components(edges))


def compute_nearest_centroid_agreement(agents):
    features = agents[list(segments.FEATURES)]
    scaled_features = features / features.std()
    centroids = scaled_features.groupby(agents.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    return (distances.argmin(axis=1) + 1 == agents.segment).mean()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_agents_are_assigned_to_nearest_centroid(spark, request, folder):
    agents = agent_models.agent_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert "UNKNOWN" not in set(agents.agent)
    assert compute_nearest_centroid_agreement(agents) >= 0.98
    assert agents.segment.value_counts(normalize=True).min() >= 0.02


@pytest.mark.parametrize(
    ("paces", "expected"),
    [
        ([3.0] * 5, [1] * 5),
        ([3.0, 3.0, 9.0, 5.0], [1, 1, 3, 2]),
        ([1.0] * 200 + [1.001, 1e3, 1e9], [1] * 200 + [2, 3, 4]),
    ],
    ids=["all-alike", "three-kinds", "outliers"],
)
def test_no_segment_is_empty(spark, paces, expected):
    rows = [(agent, pace, 0.3, 0.1) for agent, pace in enumerate(paces)]
    features_df = spark.createDataFrame(rows, ["agent", *segments.FEATURES])
    assignments = segments.segment(features_df).orderBy("agent").collect()
    assert [row.segment for row in assignments] == expected


def test_segmentation_retries_until_convergence_or_raises(spark, monkeypatch):
    rows = [
        (n, *point)
        for n, point in enumerate(np.random.default_rng(0).random((60, 3)).tolist())
    ]
    features_df = spark.createDataFrame(rows, ["agent", *segments.FEATURES]).coalesce(1)
    monkeypatch.setattr(segments, "FIRST_ITERATIONS", 1)
    assert (
        compute_nearest_centroid_agreement(segments.segment(features_df).toPandas())
        == 1
    )
    monkeypatch.setattr(segments, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        segments.segment(features_df)


def test_features_infer_shift_time_unit_per_row(spark):
    rows = [build.activity(shift=shift) for shift in (8.0, 28_800.0, 28_800_000.0)]
    rows.append(build.activity(agent_code="idle", attempts=0))
    features_df = segments.build_agent_features(
        build.account(spark, agent_activity=rows).activity
    )
    assert_same_rows(features_df, [("ANA", 1.25, 0.4, 0.25)])


def test_commitment_model_beats_campaign_baseline_on_holdout_months(spark, sample_dir):
    predictions = agent_models.commitment_model(spark, sample_dir).toPandas()
    assert len(predictions) >= 200
    assert predictions.period.min() == 202601
    errors = (
        predictions[["expected", "baseline"]]
        .sub(predictions.commitments, axis=0)
        .abs()
        .sum()
    )
    assert errors.expected < 0.9 * errors.baseline


def test_commitment_predictions_are_bounded_and_have_no_target_leakage(spark, odd_dir):
    activity_df = conformed.clean_activity(spark, odd_dir)
    inflated_target = F.when(F.col("period") >= 202601, 99).otherwise(
        F.col("commitments")
    )
    original_df = predict_commitments(activity_df, 202601)
    altered_df = predict_commitments(
        activity_df.withColumn("commitments", inflated_target), 202601
    )
    assert_same_rows(original_df.drop("commitments"), altered_df.drop("commitments"))
    assert all(0 <= row.expected <= row.contacts for row in original_df.collect())


def test_new_agent_prediction_falls_back_to_campaign_rate(spark):
    rows = [
        build.activity(period=202512),
        build.activity(agent_code="new", contacts=20),
        build.activity(agent_code="new", product_id=build.REFI),
    ]
    predictions_df = predict_commitments(
        build.account(spark, agent_activity=rows).activity, 202601
    )
    assert_same_rows(
        predictions_df.select("campaign", "baseline", "expected"),
        [("AVANCE", 5.0, 5.0), ("REFINANCIAMIENTO", 0.0, 0.0)],
    )
