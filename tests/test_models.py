"""Validate trained models against NumPy reference implementations and held-out data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from chartrhyme.models.blend import ForecastBlend
from chartrhyme.models.clusters import ShapeClusters
from chartrhyme.models.components import WindowComponents
from chartrhyme.models.direction import DirectionModel
from chartrhyme.operators.series import BLOCK_SIZE_SETTING, Series
from chartrhyme.plans import discovery, forecasting
from chartrhyme.plans.sql import build_statement
from tests import brute_force
from tests.support import (
    create_df,
    collect_sorted_rows,
    run_sql,
    create_series,
    settings,
)

CUTOFF = datetime(2024, 3, 18)

pytestmark = pytest.mark.usefixtures("as_if_large")


def squared_distances(points, centroids):
    squared_norms = np.square(points).sum(axis=1, keepdims=True) + np.square(
        centroids
    ).sum(axis=1)
    return squared_norms - 2 * points @ centroids.T


def converged_k_means_cost(points, rng):
    centroids, labels = rng.choice(np.unique(points, axis=0), 8, replace=False), None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return np.mean(scores[labels][:, None] > scores[~labels])


def test_clusters_converge_with_low_cost_and_are_saved(spark, market, tmp_path):
    windows = brute_force.scaled_windows(market)
    actual = collect_sorted_rows(discovery.shape_clusters(spark, market, str(tmp_path)))
    assert [row[:2] for row in actual] == sorted(windows)
    points = np.array([windows[row[:2]] for row in actual])
    labels, actual_distances = (
        np.array([row[column] for row in actual]) for column in (2, 3)
    )
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(8)])
    distances = squared_distances(points, centroids)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-10
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    rng = np.random.default_rng(0)
    assert actual_distances.sum() <= 1.05 * min(
        converged_k_means_cost(points, rng) for _ in range(10)
    )
    assert ShapeClusters.load(
        spark, f"{tmp_path}/shape_clusters"
    ).shapes == pytest.approx(centroids)
    assert collect_sorted_rows(discovery.shape_clusters(spark, market)) == actual


def test_clustering_cost_on_large_input_is_close_to_converged_k_means(
    spark, sample_tables
):
    bars = brute_force.load_bars_by_symbol(sample_tables)
    with settings(spark, {BLOCK_SIZE_SETTING: 2048}):
        actual = collect_sorted_rows(discovery.shape_clusters(spark, sample_tables))
    assert len(actual) > 20_000
    points = np.array(
        [
            brute_force.min_max_scale(bars[row[0]][row[1] : row[1] + 59])
            for row in actual
        ]
    )
    labels, actual_distances = (
        np.array([row[column] for row in actual]) for column in (2, 3)
    )
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(8)])
    assert (
        np.mean(squared_distances(points, centroids).argmin(axis=1) == labels) >= 0.97
    )
    rng = np.random.default_rng(0)
    assert actual_distances.sum() <= 1.03 * min(
        converged_k_means_cost(points, rng) for _ in range(10)
    )


def test_fit_raises_when_model_does_not_converge(spark):
    rng = random.Random(1)
    blocks_df = create_series(
        spark, A=[rng.random() for _ in range(300)]
    ).window_blocks(5, follow=10)
    with pytest.raises(ArithmeticError, match="did not settle"):
        ShapeClusters.fit(blocks_df, size=5, clusters=2, tolerance=0, max_passes=1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        DirectionModel.fit(blocks_df, cutoff=300, size=5, max_passes=1)


def test_clustering_handles_fewer_distinct_shapes_than_clusters(spark):
    blocks_df = create_series(spark, A=[1, 2] * 10, B=[3] * 10).window_blocks(4)
    assignments_df = ShapeClusters.fit(blocks_df, size=4).assign(blocks_df)
    assert set(
        collect_sorted_rows(assignments_df, "cluster_id", "squared_distance")
    ) == {(0, 0.0), (1, 0.0)}


def test_principal_components_match_svd(spark, market, tmp_path):
    points = np.array(list(brute_force.scaled_windows(market).values()))
    _, singular_values, singular_vectors = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    actual = np.array(
        collect_sorted_rows(discovery.window_components(spark, market, str(tmp_path)))
    )
    assert actual[:, :2].tolist() == [
        [k, pos] for k in (1, 2, 3, 4) for pos in range(59)
    ]
    assert np.abs(
        actual[:, 2].reshape(4, 59) @ singular_vectors[:4].T
    ) == pytest.approx(np.eye(4), abs=1e-9)
    assert actual[::59, 3] == pytest.approx(
        singular_values[:4] ** 2 / np.sum(singular_values**2)
    )
    saved_model = WindowComponents.load(spark, f"{tmp_path}/window_components")
    assert saved_model.mean == pytest.approx(points.mean(axis=0))


def test_zero_variance_across_windows_yields_no_components(spark):
    blocks_df = create_series(spark, A=range(200), B=[3] * 70).window_blocks(59)
    assert WindowComponents.fit(blocks_df).describe(spark).count() == 0


def test_direction_model_scores_exactly_the_held_out_examples(spark, market, tmp_path):
    prices, timestamps = (
        brute_force.load_bars_by_symbol(market, column) for column in ("price", "ts")
    )
    actual = collect_sorted_rows(
        forecasting.direction_model(spark, market, str(tmp_path))
    )
    weights = DirectionModel.load(spark, f"{tmp_path}/direction_model").weights
    expected, gradient = [], -weights
    for (symb, start), scaled in sorted(brute_force.scaled_windows(market).items()):
        end, features = start + 58, np.array([1, *scaled])
        if end + 10 < len(prices[symb]):
            went_up = prices[symb][end + 10] > prices[symb][end]
            probability = 1 / (1 + np.exp(-weights @ features))
            if timestamps[symb][end + 10] < CUTOFF:
                gradient = gradient + (went_up - probability) * features
            if timestamps[symb][end] >= CUTOFF:
                expected.append(
                    (symb, timestamps[symb][end], went_up, pytest.approx(probability))
                )
    assert actual == expected
    assert np.abs(gradient).max() < 0.5


def test_direction_model_learns_mean_reversion_without_lookahead(spark):
    rng = random.Random(6)
    timestamps = [CUTOFF + timedelta(minutes=i) for i in range(-1500, 500)]
    prices = [100 + rng.gauss(0, 1) for _ in timestamps]

    def build_blocks(values):
        bars = [("A", ts, price) for ts, price in zip(timestamps, values)]
        series = Series.from_bars(
            create_df(spark, "symb string, ts timestamp_ntz, price double", bars)
        )
        return series.window_blocks(59, follow=10)

    model = DirectionModel.fit(build_blocks(prices), CUTOFF.date())
    predictions = collect_sorted_rows(
        model.score(build_blocks(prices), CUTOFF.date()), "went_up", "up_probability"
    )
    assert roc_auc(*zip(*predictions)) > 0.75
    altered_holdout_df = build_blocks(prices[:1500] + sorted(prices[1500:]))
    assert np.array_equal(
        DirectionModel.fit(altered_holdout_df, CUTOFF.date()).weights, model.weights
    )


def test_blend_matches_least_squares_fit_on_outcomes_before_cutoff(spark, market):
    trials_pdf = run_sql(
        f"{build_statement('backtest_trials')} WHERE rt_size = 59", market
    ).to_pandas()
    forecast_return = trials_pdf.forecast_growth - 1
    design_matrix = np.column_stack(
        [
            np.ones(len(trials_pdf)),
            forecast_return,
            forecast_return * trials_pdf.similarity,
        ]
    )
    train_mask = trials_pdf.outcome_ts < CUTOFF
    coefficients = np.linalg.lstsq(
        design_matrix[train_mask], trials_pdf.actual_growth[train_mask]
    )[0]
    holdout_pdf = trials_pdf.assign(blended=design_matrix @ coefficients)[
        trials_pdf.ts >= CUTOFF
    ]
    assert collect_sorted_rows(forecasting.forecast_blend_model(spark, market)) == [
        (
            t.symb,
            t.ts,
            t.forecast_growth,
            pytest.approx(t.blended, rel=1e-10),
            t.actual_growth,
        )
        for t in holdout_pdf.sort_values(["symb", "ts"]).itertuples()
    ]


@pytest.mark.parametrize(
    "trials",
    [
        [],
        [(1.01, 0.5, 1.0), (0.97, 0.9, 1.1)],
        [(growth, 0.7, 1.0) for growth in (1.01, 0.97, 1.03, 1.2)],
        [(1.013, similarity, similarity) for similarity in (0.1, 0.5, 0.7, 0.9)],
    ],
    ids=["none", "two", "one similarity", "one forecast"],
)
def test_blend_is_null_when_design_matrix_is_rank_deficient(spark, trials):
    trials_df = create_df(
        spark, "forecast_growth double, similarity double, actual_growth double", trials
    )
    assert collect_sorted_rows(
        spark.range(1).select(ForecastBlend.fit(trials_df).blended_growth())
    ) == [(None,)]
