"""Tests for query plan shuffle counts and for the main queries on empty input tables."""

import re

import pytest

from tastemill.cli import QUERIES
from tastemill.sources.tables import SCHEMAS, table_path
from tests.support import assert_same_table, run_sql, get_reference_sql


@pytest.fixture
def explained(spark, data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(table, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        table(name, []).write.parquet(table_path(base_dir, name))
    return base_dir


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name, count", [("monthly_baskets", 1)])
def test_simple_queries_have_expected_shuffle_count(explained, name, count):
    assert count_shuffles(explained(name)) == count


@pytest.mark.parametrize(
    "name",
    [
        "dataset_shapes",
        "rating_quality_report",
        "service_rule_recommendations",
        "hybrid_recommendations",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_table(
        QUERIES[name](spark, empty_dir).toArrow(),
        run_sql(empty_dir, get_reference_sql(name)),
    )
