from datetime import datetime
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from tastemill.jobs.correlation_store import CorrelationStore
from tastemill.operators import (
    rating_matrix,
    tiles,
)
from tastemill.operators.rating_log import get_latest_favorites
from tastemill.operators.rating_matrix import RatingMatrix
from tastemill.sources.stored import StoredTable
from tests import brute_force
from tests.brute_force import overlap_and_pearson
from tests.samples import rating_log
from tests.support import assert_rows

RARE_UP_TO = 25
MOVIES, RATINGS = rating_log()

# Add 20 users who duplicate one user's ratings and differ only in which rare movie they also rated.
MOVIES += [(movie, f"Rare {movie}", None) for movie in range(100, 105)]
RATINGS += [
    (user, *row[1:])
    for user in range(1000, 1020)
    for row in RATINGS
    if row[0] == 5_000_000_000
]
RATINGS += [(user, 100 + user % 5, 5.0, None) for user in range(1000, 1020)]

CELLS = brute_force.rating_cells(MOVIES, RATINGS, RARE_UP_TO)
REQUESTED_USERS = sorted(CELLS)[::6]


def exclude_rated(user, scores):
    rated = {movie for rater, movie, *_ in RATINGS if rater == user}
    return {movie: score for movie, score in scores.items() if movie not in rated}


@pytest.fixture(scope="module")
def matrix(table):
    return RatingMatrix(table("movies", MOVIES), table("ratings", RATINGS), RARE_UP_TO)


@pytest.fixture(scope="module")
def users(table):
    return table(
        "user_id bigint", zip([*REQUESTED_USERS, REQUESTED_USERS[0], None, 424242])
    )


@pytest.fixture(scope="module")
def tiny(table):
    """Build a matrix for titles A-F. E has one rating, F has none, and user 5 has zero variance."""
    ratings_by_user = {
        1: [5, 3, 1],
        2: [5, 4, 3, 5],
        3: [4, 5, 3, 4, 2],
        4: [1, 3, 5, 1],
        5: [3, 3, 3],
        6: [4],
    }
    ratings = [
        (u, m, r, datetime(2020, 1, m))
        for u, row in ratings_by_user.items()
        for m, r in enumerate(row, 1)
    ]
    return RatingMatrix(
        table("movies", enumerate("ABCDEF", 1)), table("ratings", ratings), 1
    )


@pytest.fixture
def sent_to_python(monkeypatch):
    """Capture the build-side and stream-side rows of each `tiles.map_passing` call."""
    calls = []
    original_map_passing = tiles.map_passing

    def spy(build_df, stream_df, *args, **kwargs):
        calls.append((build_df.collect(), stream_df.collect()))
        return original_map_passing(build_df, stream_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "map_passing", spy)
    return calls


def test_cells_merge_duplicate_titles_and_skip_invalid_rows(matrix):
    expected = [
        (user, title, r) for user, cells in CELLS.items() for title, r in cells.items()
    ]
    assert_rows(matrix.titled_cells.drop("rating_count"), expected)


def test_rare_title_threshold_is_inclusive(tiny):
    assert_rows(tiny.titles.select("title"), zip("ABCD"))
    assert_rows(
        rating_matrix.compute_stage_counts(tiny.movies, tiny.ratings, 1),
        [
            ("ratings", 20, 6, 5),
            ("catalogued", 21, 6, 6),
            ("popular", 19, 6, 4),
            ("cells", 19, 6, 4),
        ],
    )


def test_keywords_match_literally(table):
    titles = ["100% Up", "a_b", "Café 😀!", "", "no cells"]
    ratings_df = table(
        "ratings",
        [
            (1, n, None if title == "no cells" else 3.0)
            for n, title in enumerate(titles)
        ],
    )
    keywords = ["", "%", "_", ".", "up", "0% U", "0% X", "é 😀!", "a_b ", "no", "%"]
    matches_df = rating_matrix.search_titles(
        RatingMatrix(table("movies", enumerate(titles)), ratings_df, 0),
        table("keyword string", zip([*keywords, None])),
    )
    assert_rows(
        matches_df,
        {(word, title) for word in keywords for title in titles[:-1] if word in title},
    )


def test_latest_favorite_prefers_non_null_timestamps_and_lower_ids(table):
    rated_at = datetime(2020, 1, 1)
    rows = [
        (1, 9, 5.0, rated_at),
        (1, 8, 5.0, rated_at),
        (1, 1, 5.0, None),
        (1, 8, 1.0, datetime(2021, 1, 1)),
    ]
    rows += [(2, 4, 5.0, None), (2, 3, 5.5, rated_at), (None, 1, 5.0, rated_at)]
    assert_rows(
        get_latest_favorites(table("ratings", rows)), [(1, 8, rated_at), (2, 4, None)]
    )


def recompute_correlations(movies, ratings):
    columns = brute_force.transpose(
        brute_force.rating_cells(movies, ratings, RARE_UP_TO)
    )
    pairs = {
        (a, b): overlap_and_pearson(columns[a], columns[b])
        for a, b in combinations(sorted(columns), 2)
    }
    return {pair: stats for pair, stats in pairs.items() if stats[0]}


def test_incremental_correlations_handle_title_changes_failures_and_replays(
    spark, table, tmp_path, monkeypatch
):
    store = CorrelationStore(spark, str(tmp_path), RARE_UP_TO)
    # Title 9 is still rare after the initial load; the second batch merges Title 6 into Title 0.
    title_9_rows, other_rows = (
        [row for row in RATINGS if (row[1] == 9) == is_title_9]
        for is_title_9 in (True, False)
    )
    initial_rows = other_rows[::2] + title_9_rows[:20]
    new_rows = other_rows[1::2] + title_9_rows[20:]
    updated_movies = [
        (m, "Title 0" if m == 6 else title, None) for m, title, _ in MOVIES
    ]
    batch = table("movies", updated_movies), table("ratings", new_rows)
    store.apply(0, table("movies", MOVIES), table("ratings", initial_rows))

    original_replace = StoredTable.replace

    def fail_before_final_write(target, df, batch_id):
        if target == store.correlations:
            raise InterruptedError
        return original_replace(target, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_before_final_write)
        store.apply(1, *batch)
    store.apply(1, *batch)
    store.apply(1, *batch)

    before = recompute_correlations(MOVIES, initial_rows)
    after = recompute_correlations(updated_movies, RATINGS)
    assert before.keys() - after.keys() and after.keys() - before.keys()
    expected = [
        (*pair, *stats, before.get(pair, (0, None))[1]) for pair, stats in after.items()
    ]
    assert_rows(store.changes(1), expected)
    with pytest.raises(ValueError, match="batch 2"):
        store.apply(3, *batch)
