"""End-to-end tests that run jobs through the CLI on CSV files and catalog tables."""

import csv

import pytest

from tastemill.cli import JOBS, build_parser, main
from tastemill.jobs.output import Output
from tests import brute_force
from tests.brute_force import is_valid_number, rank_by_score
from tests.samples import make_purchase_log, rating_log
from tests.support import assert_rows

MOVIES, RATINGS = rating_log(users=60)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(name, header, rows):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header.split(","), *rows])
        return str(tmp_path / name)

    return write_csv


@pytest.fixture
def movies(csv_file):
    return csv_file("movies.csv", "movieId,title,genres", MOVIES)


@pytest.fixture
def ratings(csv_file):
    return csv_file("ratings.csv", "userId,movieId,rating,timestamp", RATINGS)


@pytest.fixture
def out(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("name", [*JOBS, "query"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "output" in capsys.readouterr().out


def test_rule_mining_reports_skipped_purchases_and_feeds_streaming_job(
    table, csv_file, out, tmp_path
):
    rows = make_purchase_log()
    source = csv_file(
        "purchases.csv", "UserId,ServiceId,CategoryId,CreateDate", [*rows, (1, 2)]
    )
    options = "--input-format csv --min-support 0.1 --count 1 --rank-by confidence"
    options += " --keep-by confidence --keep-from 0.3"
    main(["recommend-services", source, out.folder, *options.split()])
    assert_rows(out["report"].select("purchases", "skipped_purchases"), [(420, 4)])
    assert out["rules"].filter("confidence < 0.3").isEmpty()
    assert out["recommendations"].columns == [
        "seed",
        "rank",
        "recommended",
        "confidence",
    ]
    assert_rows(out["recommendations"].select("rank").distinct(), [(1,)])

    stream_dir = str(tmp_path / "arriving")
    table("service_purchases", [(1, 0, 0, "2024-01-01 00:00:00")]).write.parquet(
        stream_dir
    )
    main(["stream-offers", stream_dir, out.folder, "--rules", out.table("rules").path])
    assert out["answers"].first().recommended is not None


def test_jobs_read_upstream_output_tables(table, movies, ratings, out, tmp_path):
    empty_catalog_path = str(tmp_path / "no-movies")
    table("movies", []).write.parquet(empty_catalog_path)
    main(["merge-catalog", movies, empty_catalog_path, out.folder])
    main(["load-ratings", ratings, out.folder])
    common_args = [
        out.table("catalog").path,
        out.table("ratings").path,
        out.folder,
        "--rare-up-to",
        "9",
    ]
    main(["build-rating-matrix", *common_args])
    matrix_args = ["--stored-matrix", out.table("matrix").path]
    main(
        [
            "recommend-by-item",
            *common_args,
            *matrix_args,
            "--titles",
            "Title 0",
            "--count",
            "3",
        ]
    )

    columns = brute_force.transpose(brute_force.rating_cells(MOVIES, RATINGS, 9))
    correlate = brute_force.overlap_and_pearson
    scores = {
        title: correlate(columns["Title 0"], column)[1]
        for title, column in columns.items()
    }
    assert_rows(
        out["recommendations"].select("rank", "title", "correlation"),
        rank_by_score(scores, 3),
    )


def test_title_search_then_recommend_excludes_seed_and_low_overlap_titles(
    movies, ratings, out
):
    common_args = [
        movies,
        ratings,
        out.folder,
        "--input-format",
        "csv",
        "--rare-up-to",
        "9",
    ]
    main(["search-titles", *common_args, "--keywords", "e 0", "title"])
    assert_rows(out["titles"], [("e 0", "Title 0")])

    options = "--no-include-seed --min-shared-users 25 --count 99"
    main(["recommend-by-item", *common_args, "--titles", "Title 0", *options.split()])
    columns = brute_force.transpose(brute_force.rating_cells(MOVIES, RATINGS, 9))
    seed_ratings = columns.pop("Title 0")
    expected = [
        title
        for title, column in columns.items()
        if len(column.keys() & seed_ratings) >= 25
    ]
    assert 0 < len(expected) < len(columns)
    assert_rows(out["recommendations"].select("title"), zip(expected))


def test_profile_ratings_and_recommend_unseen_cover_all_matrix_users(
    movies, ratings, out
):
    common_args = [
        movies,
        ratings,
        out.folder,
        "--input-format",
        "csv",
        "--rare-up-to",
        "9",
    ]
    main(["profile-ratings", *common_args, "--scale", "0.5", "5"])
    main(
        [
            "recommend-unseen",
            *common_args,
            "--shared-above",
            "3",
            "--score-above",
            "1",
            "--count",
            "2",
        ]
    )
    # IDs in CSV files are unsigned, so user -1 is parsed as null.
    users = brute_force.rating_cells(MOVIES, RATINGS, 9).keys() - {-1}
    assert out["quality"].filter("check_name = 'off_scale'").first().failing == 2
    assert out["shapes"].filter("stage = 'cells'").first().users == len(users)
    assert out["columns"].count() == 7
    recs_by_user = dict(out["recommendations"].select("user_id", "movie_ids").collect())
    assert recs_by_user.keys() == users
    assert max(map(len, recs_by_user.values())) == 2


def test_saved_model_trained_on_movie_subset_predicts_and_recommends(
    csv_file, movies, ratings, out
):
    csv_args = ["--input-format", "csv"]
    movie_ids = {3, 4, 5}
    main(
        [
            "train-model",
            ratings,
            out.folder,
            *csv_args,
            "--movie-ids",
            *map(str, movie_ids),
        ]
    )
    model_path = out.table("model").path
    rated = {
        (u, m)
        for u, m, rating, _ in RATINGS
        if m in movie_ids and is_valid_number(rating)
    }
    user = max(rated)[0]

    requests = csv_file(
        "requests.csv", "request,user,movie", [(1, user, 3), (2, user, 0)]
    )
    main(["estimate-ratings", model_path, requests, out.folder, *csv_args])
    assert_rows(
        out["estimates"].select("request_id", "known"), [(1, "both"), (2, "user")]
    )

    main(["recommend-by-factors", model_path, movies, ratings, out.folder, *csv_args])
    unrated = {(user, movie) for user, _ in rated for movie in movie_ids} - rated
    assert_rows(out["recommendations"].select("user_id", "movie_id"), unrated)


def test_holdout_evaluation_on_catalog_table_reports_test_rmse(table, out):
    table("ratings", RATINGS).createOrReplaceTempView("rating_log")
    options = "--input-format table --test-share 0.5 --scale 2 4 --seed 7 --passes 1"
    main(["evaluate-holdout", "rating_log", out.folder, *options.split()])
    rows = out["predictions"].collect()
    report = out["report"].first()
    errors = [row.rating - row.estimate for row in rows if row.split == "test"]
    assert len(rows) == sum(
        row[0] is not None and is_valid_number(row[2]) for row in RATINGS
    )
    assert (
        all(2 <= row.estimate <= 4 for row in rows)
        and 0.4 < len(errors) / len(rows) < 0.6
    )
    assert report.rmse == pytest.approx(
        (sum(error**2 for error in errors) / len(errors)) ** 0.5
    )


def test_tuning_records_custom_grid_and_saves_model(csv_file, ratings, out):
    requests = csv_file(
        "requests.csv", "request,user,movie", [(1, 2, 0), (2, None, None)]
    )
    options = (
        "--input-format csv --passes 1 2 --regularizations 500 2 --folds 2 --rank 2"
    )
    main(["tune-and-estimate", ratings, requests, out.folder, *options.split()])
    grid = out["grid"].select("rmse", "passes", "setting").collect()
    assert sorted(row[1:] for row in grid) == [(1, 2), (1, 500), (2, 2), (2, 500)]
    estimates_df = out["estimates"].select("known", "cv_rmse", "passes", "setting")
    assert_rows(estimates_df, [("both", *min(grid)), ("neither", *min(grid))])
    assert_rows(out["model"].select("kind").distinct(), zip(["user", "movie", "mean"]))


def test_builtin_query_writes_output_table(data_dir, out):
    main(["query", "metadata_head_and_tail", data_dir, "--output", out.folder])
    assert out["metadata_head_and_tail"].count() == 10
