from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tastemill.functions import arrays, parsing
from tastemill.functions.keys import basket_key, year_month, service_key, uniform
from tastemill.functions.stats import clip, mae, pearson, rmse, round_score
from tests.brute_force import overlap_and_pearson
from tests.support import assert_rows

CONVERSIONS = [
    (
        parsing.parse_id,
        {"007": 7, str(2**63 - 1): 2**63 - 1},
        ["-1", " 1", "1\n", "1.0", str(2**63), "٣"],
    ),
    (parsing.parse_integer, {"-5": -5, "+0": 0}, ["1,200", "2.5M", "1e3", "--1"]),
    (
        parsing.parse_decimal,
        {"4": 4.0, "-.5": -0.5, "1e-06": 1e-6},
        ["4,5", "NaN", "1e999", "1d", "."],
    ),
    (
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2018", "2018-1-1"],
    ),
    (
        parsing.parse_time,
        {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
        [
            "2023-01-01",
            "2023-01-01T10:00:00",
            "2023-01-01 24:00:00",
            "0000-01-01 00:00:00",
        ],
    ),
]


@pytest.mark.parametrize(("parse", "good", "bad"), CONVERSIONS)
def test_parsers_accept_only_expected_format(table, parse, good, bad):
    expected = good | dict.fromkeys([*bad, "", "NA", None])
    df = table("text string", zip(expected))
    assert_rows(df.select("text", parse(col("text")).alias("value")), expected.items())


def test_composite_keys_ignore_time_zone_and_propagate_nulls(table):
    df = table(
        "a bigint, b bigint, t timestamp_ntz",
        [(2, 0, datetime(2017, 8, 31, 23, 59, 59)), (2,)],
    )
    keys_df = df.select(service_key(df.a, df.b), basket_key(df.a, year_month(df.t)))
    assert_rows(keys_df.toDF("service", "basket"), [("2_0", "2_2017-08"), (None, None)])


def test_uniform_is_unbiased_and_uncorrelated_across_salts_and_seeds(spark):
    samples_df = spark.range(20_000).select(
        uniform(1, "a", "id"), uniform(1, "b", "id"), uniform(2, "a", "id")
    )
    samples = np.array(samples_df.collect()).T
    assert 0 <= samples.min() and samples.max() < 1
    assert np.allclose(samples.mean(axis=1), 0.5, atol=0.01)
    assert np.allclose(np.corrcoef(samples), np.eye(3), atol=0.03)


def test_error_metrics_and_clipping(table):
    df = table("actual double, estimate double", [(5, 4), (3, 3), (1, 3)])
    errors = df.agg(rmse(df.actual, df.estimate), mae(df.actual, df.estimate)).first()
    assert tuple(errors) == pytest.approx(((5 / 3) ** 0.5, 1))
    values_df = table("x double", zip([0.5, 3, 7, None]))
    assert_rows(
        values_df.select(clip(values_df.x, (1, 5)).alias("x")), zip([1, 3, 5, None])
    )


def test_rounding_matches_between_spark_and_numpy(table):
    values = [667 / 1024, -667 / 1024, -1e-12, 0.1234567894, 1.0]
    spark_values = [
        row[0]
        for row in table("x double", zip(values)).select(round_score("x")).collect()
    ]
    assert list(map(repr, spark_values)) == list(
        map(repr, arrays.round_scores(np.array(values)).tolist())
    )


def sums_of(pairs):
    x, y = np.array(pairs).T
    return [
        float(s) for s in (len(x), sum(x), sum(y), sum(x * x), sum(y * y), sum(x * y))
    ]


def test_pearson_is_null_for_zero_variance_despite_rounding_error(table):
    cases = [
        [(10 / 3, n) for n in range(999)],
        [(4, 2)],
        [(1, 2), (2, 1)],
        [(0, 0), (0, 0)],
    ]
    sums_df = table(", ".join(f"s{n} double" for n in range(6)), map(sums_of, cases))
    assert [row[0] for row in sums_df.select(pearson(*sums_df)).collect()] == [
        None,
        None,
        -1,
        None,
    ]


sixths = st.integers(-6, 60).map(lambda n: n / 6)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(sixths, sixths), min_size=1, max_size=12))
def test_pearson_from_sums_matches_reference(pairs):
    _, expected = overlap_and_pearson(
        *(dict(enumerate(values)) for values in zip(*pairs))
    )
    actual = float(arrays.pearson_from_sums(*np.array(sums_of(pairs))))
    assert (
        np.isnan(actual)
        if expected is None
        else actual == pytest.approx(expected, abs=1e-9)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_chunks_cover_all_items_and_exceed_budget_by_at_most_one_item(costs, budget):
    chunks = [
        costs[chunk] for chunk in arrays.chunk_by_cost(np.array(costs, int), budget)
    ]
    assert [cost for chunk in chunks for cost in chunk] == costs
    assert all(sum(chunk[:-1]) < budget for chunk in chunks)
