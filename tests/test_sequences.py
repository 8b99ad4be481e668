from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from tastemill.operators.baskets import clean_purchases
from tastemill.operators.sequences import sequence_rules
from tests.samples import make_purchase_log
from tests.support import assert_rows

PURCHASE_SCHEMA = "user_id bigint, service string, month string"


def format_rules(rules):
    return rules.selectExpr("array_join(earlier, ',')", *rules.columns[1:])


def test_purchase_order_matters_only_across_months(table):
    timelines = {
        1: ["ab", "a", "", "c"],
        2: ["a", "ca", "c"],
        3: ["cb", "a"],
        4: ["abc"],
    }
    rows = [
        (user, service, f"2023-0{month}")
        for user, months in timelines.items()
        for month, services in enumerate(months, 1)
        for service in services * 2
    ]
    expected = [(*rule, 2, 0.5, 0.5) for rule in ("aa", "ac")]
    expected += [("b", "a", 2, 0.5, 2 / 3), ("a,a", "c", 2, 0.5, 1)]
    assert_rows(format_rules(sequence_rules(table(PURCHASE_SCHEMA, rows))), expected)


def test_rules_match_brute_force_enumeration(table, many_partitions):
    purchases = clean_purchases(table("service_purchases", make_purchase_log()))
    timelines = defaultdict(lambda: defaultdict(lambda: {None}))
    for row in purchases.orderBy("month").collect():
        timelines[row.user_id][row.month].add(row.service)
    support_counts = Counter(
        seq
        for months in timelines.values()
        for seq in {
            tuple(filter(None, combination))
            for combination in product(*months.values())
        }
    )
    expected = [
        (
            ",".join(seq[:-1]),
            seq[-1],
            count,
            count / len(timelines),
            count / support_counts[seq[:-1]],
        )
        for seq, count in support_counts.items()
        if len(seq) > 1 and count * 10 >= len(timelines)
    ]
    assert min(row[3] for row in expected) == 0.1
    assert_rows(format_rules(sequence_rules(purchases, 0.1)), expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", "2023-01"), (1, "b", "2023-02")]])
def test_returns_no_rules_for_fewer_than_two_customers(table, rows):
    assert_rows(format_rules(sequence_rules(table(PURCHASE_SCHEMA, rows))), [])


def test_does_not_materialize_a_row_per_customer_and_sequence(
    spark, table, monkeypatch
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    rows = product(range(50), "abc", ["2023-01", "2023-02", "2023-03"])
    rules = sequence_rules(table(PURCHASE_SCHEMA, rows))
    assert [rule.customers for rule in rules.collect()] == [50] * (9 + 27)
    assert max(row_counts) == 50
