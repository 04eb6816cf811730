"""Tests for report restatements: hand-computed cases, a SQL cross-check and shuffle volume."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from orderbook.crosscheck import build_sql
from orderbook.operators.restatement import ORDER_KEY, SECTIONS, changed_orders
from orderbook.plans.report.delivery import order_report_every_structure, report_changes
from tests.builders import (
    ABANDONED,
    CONTRACT,
    END,
    field,
    instalment,
    assign_instalment_ids,
)
from tests.compare import assert_matches_sql, rows, collect_shuffle_stats
from tests.running import AQE_DISABLED_CONF, configured
from tests.worked_example import build_example_tables

SAMPLE_VALUES_BY_TYPE = {
    "string": ["", "a", "A"],
    "long": [0, 1],
    "integer": [0, 1],
    "decimal": [Decimal(0), Decimal("0.01")],
    "timestamp_ntz": [datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 1)],
}


@pytest.fixture(scope="module")
def delivery(spark, extracts, tmp_path_factory):
    """Write the reports for the example tables and return the output directory and report DataFrame."""
    output_dir = str(tmp_path_factory.mktemp("delivered"))
    return output_dir, order_report_every_structure(
        spark, extracts(**build_example_tables()), output_dir=output_dir
    )


def test_late_changes_are_reported_by_order_and_section(spark, extracts, delivery):
    tables = build_example_tables()
    updates = {
        1: {"status_id": ABANDONED},
        6: {"structure_id": 20},
        10: {"disabled": 0},
        12: {"subject": ""},
    }
    updates[102] = {"paid_amount": 300}
    tables["billing_docs"] = [
        header | updates.get(header["doc_id"], {}) for header in tables["billing_docs"]
    ]
    tables["custom_fields"] += [
        field(13, END, "2025-06-30"),
        field(3, CONTRACT, "12,5"),
    ]
    tables["enrolment_links"] = [{"doc_id": 3, "enrolment_id": 1}]
    tables["instalments"] += assign_instalment_ids(
        [instalment(14, None, 0)], first_id=100
    )
    assert rows(report_changes(spark, extracts(**tables), output_dir=delivery[0])) == [
        (10, 1, "removed", None, 1, 0, -100, -100, -100),
        (10, 2, "restated", "amounts", 1, 1, 0, 0, 150),
        (10, 3, "restated", "enrolments,contract", 1, 1, 0, 0, 0),
        (10, 6, "removed", None, 1, 0, -100, 0, 0),
        (10, 10, "added", None, 0, 1, 40, Decimal("33.333333"), Decimal("33.333333")),
        (10, 12, "restated", "header", 1, 1, 0, 0, 0),
        (10, 13, "restated", "period", 1, 2, 2, 0, 0),
        # Order 14 is restated because its amounts change from null to zero.
        (10, 14, "restated", "amounts", 1, 1, 0, 0, 0),
        (20, 6, "added", None, 0, 1, 100, 0, 0),
    ]


def test_rejects_undelivered_year(spark, extracts, delivery):
    with pytest.raises(ValueError, match="no complete delivery"):
        report_changes(spark, extracts(), output_dir=delivery[0], year=2023)


def test_fingerprint_diff_matches_value_comparison(spark, delivery, tmp_path):
    rng = random.Random(0)
    schema = delivery[1].drop("report_year").schema
    choices = [
        [None, *SAMPLE_VALUES_BY_TYPE[column.dataType.typeName()]]
        for column in schema[len(ORDER_KEY) :]
    ]

    def mutate_order(records):
        records, idx = [list(row) for row in records], rng.randrange(len(choices) - 1)
        match rng.randrange(4):
            case 0:
                records[0][idx] = rng.choice(choices[idx])
            case 1:
                records[0][idx], records[-1][idx] = records[-1][idx], records[0][idx]
            case 2 if choices[idx] == choices[idx + 1]:
                records[0][idx], records[0][idx + 1] = (
                    records[0][idx + 1],
                    records[0][idx],
                )
        return records[::-1] * rng.choice([0, 1, 1, 1, 1, 2])

    orders = [
        [list(map(rng.choice, choices)) for _ in range(rng.randint(1, 3))]
        for _ in range(600)
    ]
    report_dfs = []
    for name in ("report_before", "report_after"):
        report_rows = [
            (n % 3, n, *row)
            for n, records in enumerate(orders)
            for row in mutate_order(records)
        ]
        spark.createDataFrame(report_rows, schema).coalesce(2).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        report_dfs.append(spark.read.parquet(f"{tmp_path}/{name}.parquet"))
    changes_df = changed_orders(*report_dfs)
    assert (
        300
        < assert_matches_sql(changes_df, build_sql("changed_orders"), str(tmp_path))
        < 550
    )
    assert {sections for (sections,) in rows(changes_df, "sections")} >= {
        None,
        "",
        *SECTIONS,
    }


@pytest.mark.usefixtures("as_if_large")
def test_skewed_order_shuffles_one_narrow_row_per_task(spark, delivery):
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name)
        for column in delivery[1].schema
    )
    # Use id % 1 instead of a literal zero so that Spark does not constant-fold the key.
    overrides = dict.fromkeys(ORDER_KEY, col("id") % 1) | {
        "subject": col("id").cast("string")
    }
    skewed_df = (
        spark.range(100_000, numPartitions=4)
        .select("id", *null_columns)
        .withColumns(overrides)
    )
    with configured(spark, AQE_DISABLED_CONF):
        changes_df = changed_orders(skewed_df, skewed_df.filter("id > 0"))
        assert [
            (n_rows, "subject" in columns)
            for _, columns, n_rows in collect_shuffle_stats(changes_df)
        ] == [(4, False)] * 2
    assert rows(changes_df) == [(0, 0, "restated", "header", 100_000, 99_999, 0, 0, 0)]
