"""Check approximate, model-based and sampling queries against exact results and held-out data."""

import numpy as np
import pandas as pd
import pytest

from tastemill.plans import collaborative, profiles, services, streams
from tastemill.plans.ratings_sql import VALID_RATINGS, USER_TITLE_MATRIX
from tastemill.plans.services_sql import FREQUENT_SERVICE_SETS
from tests.support import assert_same_table, run_sql

PAIR_KEY = ["user_id", "movie_id"]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda query: run_sql(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def log(sql):
    return sql(VALID_RATINGS)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def earlier(ratings):
    return ratings[ratings.rated_at < "2024"]


def later(ratings):
    return ratings[ratings.rated_at >= "2024"]


def assert_ranked(df, group_col, score_col, tie_break_col):
    ordered = df.sort_values(
        [group_col, score_col, tie_break_col], ascending=[True, False, True]
    )
    assert (ordered["rank"] == ordered.groupby(group_col).cumcount() + 1).all()


def assert_estimates_match_requests(estimates, requests, ratings):
    columns = ["request_id", *PAIR_KEY]
    pd.testing.assert_frame_equal(
        estimates[columns].sort_values("request_id", ignore_index=True),
        requests[columns].sort_values("request_id", ignore_index=True),
    )
    known_idx = 2 * estimates.user_id.isin(ratings.user_id) + estimates.movie_id.isin(
        ratings.movie_id
    )
    assert (
        estimates.known == np.array(["neither", "movie", "user", "both"])[known_idx]
    ).all()
    assert estimates.estimate.between(1, 5).all()
    assert np.allclose(
        estimates.estimate[estimates.known == "neither"], ratings.rating.mean()
    )
    assert estimates.groupby(PAIR_KEY, dropna=False).estimate.nunique().max() == 1


def test_approx_audience_is_within_tolerance(run, sql):
    exact = sql("""
        SELECT title, period, count(*) AS rows, count(DISTINCT user_id) AS users
        FROM ratings JOIN movies USING (movie_id),
             unnest([coalesce(strftime(rated_at, '%Y'), 'undated'), 'all']) periods(period)
        WHERE user_id IS NOT NULL GROUP BY ALL
        """)
    merged = run(profiles.approx_title_audience).merge(exact, how="outer")
    assert len(merged) == len(exact) and (merged.row_count == merged.rows).all()
    assert (
        (merged.raters - merged.users).abs() <= np.maximum(2, 0.05 * merged.users)
    ).all()


def test_approx_activity_quantiles_are_within_rank_error_bound(run, log):
    values_by_measure = {
        "per_user": log.groupby("user_id").size(),
        "per_movie": log.groupby("movie_id").size(),
        "rating": log.rating,
    }
    result = run(profiles.approx_activity_quantiles)
    assert len(result) == 15
    for measure, percent, count, quantile in result.itertuples(index=False):
        values = values_by_measure[measure]
        target_rank = percent / 100 * count
        tolerance = 0.001 * count + 1
        assert count == len(values) and (values == quantile).any()
        min_rank = (values < quantile).sum() + 1
        max_rank = (values <= quantile).sum()
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_frequent_itemsets_match_exact_result(spark, data_dir):
    exact = run_sql(
        data_dir, f"SELECT services, support FROM ({FREQUENT_SERVICE_SETS})"
    )
    assert_same_table(
        services.approx_frequent_service_sets(spark, data_dir).toArrow(), exact
    )


def test_approx_user_neighbors_have_no_false_positives_and_high_recall(run, sql):
    matrix = sql(USER_TITLE_MATRIX).pivot(
        index="user_id", columns="title", values="rating"
    )
    neighbors = run(collaborative.approx_user_neighbors)
    assert not neighbors.duplicated(["user_id", "neighbor_id"]).any()
    assert neighbors.groupby("user_id").size().max() == 10
    user_idx = matrix.index.get_indexer(neighbors.user_id)
    neighbor_idx = matrix.index.get_indexer(neighbors.neighbor_id)
    rated = matrix.notna().to_numpy(float)
    x = matrix.fillna(0).to_numpy()
    rating_counts = rated.sum(axis=1)
    expected_counts = []
    for chunk in np.array_split(np.arange(len(x)), 60):
        n = rated[chunk] @ rated.T
        sum_x = x[chunk] @ rated.T
        sum_y = rated[chunk] @ x.T
        var_product = (n * (x[chunk] ** 2 @ rated.T) - sum_x**2) * (
            n * (rated[chunk] @ x.T**2) - sum_y**2
        )
        corr = (n * (x[chunk] @ x.T) - sum_x * sum_y) / np.sqrt(
            np.where(var_product > 1e-7, var_product, np.inf)
        )
        is_neighbor = (n * 100 > rating_counts[chunk, None] * 60) & (
            corr >= 0.65 - 5e-10
        )
        is_neighbor[np.arange(len(chunk)), chunk] = False
        expected_counts.extend(np.minimum(is_neighbor.sum(axis=1), 10))
        in_chunk = np.isin(user_idx, chunk)
        pair_idx = user_idx[in_chunk] - chunk[0], neighbor_idx[in_chunk]
        assert (
            is_neighbor[pair_idx].all()
            and (n[pair_idx] == neighbors.shared_titles[in_chunk]).all()
        )
        assert np.allclose(
            corr[pair_idx], neighbors.correlation[in_chunk], atol=2e-9, rtol=0
        )
    assert len(neighbors) >= 0.9 * sum(expected_counts)
    assert (rating_counts[user_idx] > 20).sum() >= 0.9 * np.array(expected_counts)[
        rating_counts > 20
    ].sum()


def test_all_recommenders_are_compared_on_the_same_users(run):
    report = run(collaborative.compare_recommenders).set_index("recommender")
    assert len(report) == 6 and report.test_users.nunique() == 1
    assert (report.hits > 0).all() and (report.offers <= 10 * report.users_served).all()
    assert report.users_served["most_popular"] == report.test_users.max()
    assert (
        report.users_served["hybrid"]
        > report.users_served[["user_based", "item_based"]].max()
    )
    assert report.coverage["factors"] > report.coverage["most_popular"]


def test_streaming_estimates_cover_every_request(run, sql, log):
    estimates = run(streams.stream_factor_estimates)
    assert_estimates_match_requests(estimates, sql("FROM pair_requests"), log)
    labeled = estimates.merge(log.groupby(PAIR_KEY, as_index=False).rating.mean())
    assert rmse(labeled.rating - labeled.estimate) <= 0.75 * log.rating.std()
