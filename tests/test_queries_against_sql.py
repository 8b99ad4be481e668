"""Compare each deterministic built-in query with its reference SQL."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tastemill.cli import QUERIES
from tests.support import assert_same_table, run_sql, get_reference_sql

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql_without_cross_joins_or_row_udfs(
    spark, data_dir, written_plans, name
):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_table(result.toArrow(), expected)
    assert not UNSCALABLE_OPERATORS.search(
        "\n".join([*written_plans, get_physical_plan(result)])
    )
