from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tastemill.functions.stats import rmse
from tastemill.operators.biases import fit_biases
from tests.brute_force import is_valid_number
from tests.samples import rating_log
from tests.support import assert_rows

_, RATINGS = rating_log(users=300, movies=40)
PAIR_SCHEMA = "user_id bigint, movie_id bigint"


@pytest.fixture(scope="module")
def ratings(table):
    return table("ratings", RATINGS)


def collect_model_params(df):
    return {row.id: np.array([row.bias, *row.factors]) for row in df.collect()}


def test_biases_match_closed_form_solution_on_skewed_data(table):
    rows = RATINGS + [(1, 0, 1.0, None)] * (len(RATINGS) // 2)
    ratings_pdf = pd.DataFrame(
        [row[:3] for row in rows if row[0] is not None and is_valid_number(row[2])]
    )
    design = pd.get_dummies(
        ratings_pdf[[0, 1]], columns=[0, 1], prefix=["user", "movie"], dtype=float
    )
    x, mean = design.to_numpy(), ratings_pdf[2].mean()
    biases = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (ratings_pdf[2] - mean)
    )
    expected = [
        (name.split("_")[0], int(name.split("_")[1]), int(count), mean + bias)
        for name, count, bias in zip(design.columns, x.sum(axis=0), biases)
    ]
    assert_rows(fit_biases(table("ratings", rows), tolerance=1e-10), expected)
