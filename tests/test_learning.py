"""Evaluate the models on held-out data and against a reference k-means implementation."""

import hashlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from clientloom import plans
from clientloom.models import logistic, matching
from clientloom.models.segments import with_segments
from clientloom.sources.collections import dataframe_from_columns, read_collections
from tests.support import plain, png_files
from tests.support.rows import add_rows, assert_same_rows, read_rows, rows_of


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_propensity_outperforms_activity_baseline_on_held_out_customers(spark, sample):
    predictions = plans.deal_propensity(spark, sample).join(
        plans.score_outcomes(spark, sample), "_id"
    )
    predictions = pd.DataFrame(rows_of(predictions))
    assert len(predictions) == len(read_rows(sample, "customers"))
    assert (predictions.has_deal == (predictions.totalDeals > 0)).all()
    hash_prefixes = predictions["_id"].map(
        lambda _id: hashlib.sha256(_id.encode()).hexdigest()[0]
    )
    assert (predictions.held_out == hash_prefixes.isin(list("0123"))).all()

    holdout = predictions[predictions.held_out]
    baseline_auc = compute_roc_auc(
        holdout.totalTasks + holdout.totalTickets, holdout.has_deal
    )
    assert compute_roc_auc(holdout.probability, holdout.has_deal) > baseline_auc
    assert abs(holdout.probability.mean() - holdout.has_deal.mean()) < 0.08


def test_saved_propensity_model_scores_are_independent_of_deal_links(
    spark, odd, tmp_path
):
    output_dir = str(tmp_path / "output")
    expected = rows_of(plans.deal_propensity(spark, odd, output_dir).drop("has_deal"))
    links = [
        link for link in read_rows(odd, "conformities") if link["relType"] != "deal"
    ]
    no_deals_dir = add_rows(
        tmp_path, customers=read_rows(odd, "customers"), conformities=links
    )
    rescored_df = plans.deal_propensity(spark, no_deals_dir, output_dir, train=False)
    assert_same_rows(rescored_df.drop("has_deal"), expected)
    retrained_df = plans.deal_propensity(spark, no_deals_dir)
    assert all(0 <= row.probability < 0.5 for row in retrained_df.collect())


def test_scoring_without_saved_model_raises(spark, odd):
    with pytest.raises(ValueError, match="No model"):
        plans.deal_propensity(spark, odd, train=False)


def compute_kmeans_cost(
    points: np.ndarray, segments: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the k-means cost of an assignment and the segment of each point's nearest centroid."""
    segment_ids = np.unique(segments)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), segment_ids.searchsorted(segments)
    ]
    return assigned_distances.sum(), segment_ids[distances.argmin(axis=1)]


def compute_converged_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    segments = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    while True:
        cost, nearest = compute_kmeans_cost(points, segments)
        if (nearest == segments).all():
            return cost
        segments = nearest


def test_segment_cost_is_close_to_best_kmeans_restart(spark, tables):
    assignments = pd.DataFrame(rows_of(plans.customer_segments(spark, tables)))
    assert len(assignments) == len(read_rows(tables, "customers")) and set(
        assignments.segment
    ) == set(range(5))
    points = np.log1p(assignments[["deals", "tickets", "tasks"]].to_numpy())
    cost, nearest = compute_kmeans_cost(points, assignments.segment.to_numpy())
    assert cost <= 1.05 * min(
        compute_converged_cost(points, seed) for seed in range(10)
    )
    assert (nearest == assignments.segment).all()


def test_small_outlier_cluster_gets_its_own_segment(spark, caplog):
    rng = np.random.default_rng(1)
    inliers = np.indices((17, 17, 17)).reshape(3, -1).T.repeat(2, axis=0)
    counts = np.vstack([inliers, rng.integers(10**6, 10**7, (60, 3))])
    features_df = dataframe_from_columns(spark, **dict(zip("abc", counts.T)))
    assignments = pd.DataFrame(rows_of(with_segments(features_df, "abc", 5)))
    points = np.log1p(assignments[list("abc")].to_numpy())
    cost, _ = compute_kmeans_cost(points, assignments.segment.to_numpy())
    assert cost <= 1.05 * min(
        compute_converged_cost(points, seed) for seed in range(10)
    )
    assert (
        assignments.segment.value_counts()[4] == 60
        and "not converged" not in caplog.text
    )
    with_segments(features_df, "abc", 5, max_iterations=1)
    assert "not converged" in caplog.text


@pytest.fixture(scope="module")
def twins(tmp_path_factory) -> str:
    """Write two synthetic records per person, with random names and a shared placeholder email."""
    rng, customers, files = Random(5), [], []
    for person in range(160):
        image = np.random.default_rng(person).integers(0, 256, (4, 4, 3))
        files.append({"url": f"u{person}", "content": png_files.encode(image)})
        customers += [
            {
                "_id": f"{prefix}{person}",
                "firstName": f"Name{rng.randrange(100)}",
                "primaryEmail": "nobody@crm.test",
                "primaryPhone": f"999000{person:04}" if person < 150 else None,
                "avatar": f"u{person}" if person < 120 else None,
                "status": "Active",
            }
            for prefix in "ab"
        ]
    data_dir = tmp_path_factory.mktemp("twins")
    return add_rows(data_dir, customers=customers, avatar_files=files, conformities=[])


def score_held_out_pairs(spark, data_dir: str) -> pd.DataFrame:
    collection_names = "customers", "conformities", "avatar_files"
    customers_df, links_df, files_df = read_collections(
        spark, data_dir, *collection_names
    )
    images_df = matching.get_personal_pictures(customers_df, files_df)
    key_combinations = matching.build_match_key_combinations(customers_df, links_df)
    pairs_df = matching.build_labelled_pairs(key_combinations, images_df, customers_df)
    probability_col = logistic.probability(
        matching.train(pairs_df, images_df, customers_df)
    )
    return pd.DataFrame(
        rows_of(pairs_df.where("held_out").withColumn("probability", probability_col))
    )


@pytest.fixture(scope="module")
def held(spark, large_sample) -> pd.DataFrame:
    return score_held_out_pairs(spark, large_sample)


def test_match_model_separates_held_out_pairs(spark, twins):
    holdout = score_held_out_pairs(spark, twins)
    assert compute_roc_auc(holdout.probability, holdout.same) > 0.8


def test_match_model_outperforms_name_and_contact_baseline(held):
    baseline_predictions = held.name.notna() & (held.email.notna() | held.phone.notna())
    model_auc = compute_roc_auc(held.probability, held.same)
    assert model_auc > compute_roc_auc(baseline_predictions, held.same) + 0.03


def test_proposed_pairs_have_higher_image_match_rate_than_rejected_pairs(held):
    match_rates = held.same.groupby(held.probability >= 0.5).mean()
    assert match_rates[True] > 0.9 and match_rates[True] > match_rates[False] + 0.05


def test_match_model_proposes_only_for_active_customers_without_avatar(spark, tables):
    active_customers = {
        customer["_id"]: customer for customer in plain.read_active_customers(tables)
    }
    rows = plans.duplicate_match_model(spark, tables, min_probability=0.0).collect()
    assert 0 < len(rows) == len({row.customer_id for row in rows})
    for row in rows:
        assert not active_customers[row.customer_id]["avatar"] and row.evidence
        assert (
            active_customers[row.match_id]["avatar"]
            or row.match_id.encode() < row.customer_id.encode()
        )


def test_match_model_learns_to_match_on_phone_not_name(spark, twins):
    proposals_df = plans.duplicate_match_model(spark, twins)
    actual = {row.customer_id: row.match_id for row in proposals_df.collect()}
    assert actual == {f"b{n}": f"a{n}" for n in range(120, 150)}
