"""Tests for selecting the most frequent value per order and custom field: eligibility, tie-breaking and skew."""

from datetime import datetime

import pytest

from orderbook.plans.report.parts import custom_fields_settled
from tests.builders import CONTRACT, DOMAIN, END, START, entry, field
from tests.compare import rows, collect_shuffle_stats
from tests.running import AQE_DISABLED_CONF, configured

DOMAINS = [
    entry("constant", n, text1=name)
    for n, name in enumerate(["Other", "Wood", "Care", "Wood", None])
]
MARCH = datetime(2024, 3, 1)
APRIL = datetime(2024, 4, 1)


def typed(order_id, field_id, *raw_values):
    return [field(order_id, field_id, value) for value in raw_values]


@pytest.fixture(scope="module")
def settled(spark, extracts):
    fields = [
        *typed(1, START, "2024-03-01", "1/4/2024", "20240401"),
        *typed(1, CONTRACT, "5", "5,00", "9"),
        *typed(1, DOMAIN, "1", "2", "3"),
        *typed(2, START, "2024-03-01", "2024-04-01"),
        *typed(2, END, "2024-03-01", "2024-04-01"),
        *typed(2, CONTRACT, "5", "9"),
        *typed(2, DOMAIN, "1", "2"),
        *typed(3, START, "2024-03-01", "", " ", None, None, "soon", "soon"),
        *typed(3, DOMAIN, "", "4", "99"),
        *typed(4, 12, "a note"),
        *typed(None, START, "2024-03-01"),
    ]
    resolved_rows = rows(
        custom_fields_settled(spark, extracts(custom_fields=fields, code_lists=DOMAINS))
    )
    assert [order_id for order_id, *_ in resolved_rows] == [1, 2, 3]
    return {order_id: tuple(values) for order_id, *values in resolved_rows}


def test_equivalent_representations_count_as_the_same_value(settled):
    assert settled[1] == (
        APRIL,
        None,
        5,
        "Wood",
        "start_ts,contract_amount,activity_domain",
        3**3,
    )


def test_breaks_ties_by_longest_period_largest_amount_and_first_domain_name(settled):
    assert settled[2] == (
        MARCH,
        APRIL,
        9,
        "Care",
        "start_ts,end_ts,contract_amount,activity_domain",
        2**4,
    )


def test_blank_and_invalid_values_are_not_selected_but_count_towards_combinations(
    settled,
):
    assert settled[3] == (MARCH, None, None, None, "", 7 * 3)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_order_with_combination_count_overflow_shuffles_one_row_per_task(
    spark, extracts
):
    fields = (
        typed(1, CONTRACT, "7", *map(str, range(60_000)))
        + typed(1, DOMAIN, "2") * 60_000
    )
    fields += (typed(1, START, "2024-03-01") + typed(1, END, "2024-04-01")) * 60_000
    with configured(spark, AQE_DISABLED_CONF):
        result_df = custom_fields_settled(
            spark, extracts(custom_fields=fields, code_lists=DOMAINS)
        )
        (n_shuffled_rows,) = (
            n_rows
            for keys, _, n_rows in collect_shuffle_stats(result_df)
            if "field_id" not in keys
        )
    assert rows(result_df) == [(1, MARCH, APRIL, 7, "Care", "contract_amount", None)]
    assert n_shuffled_rows <= int(spark.conf.get("spark.sql.shuffle.partitions"))
