"""Tests that salted joins and totals match unsalted results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from orderbook.operators import joins
from orderbook.operators.joins import SkewedKey, catalogue, lookup, sparse_lookup
from orderbook.sources.statistics import NULL_KEY, hot_keys
from tests.compare import get_physical_plan, rows
from tests.running import configured

N_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 7, a third are null, and the rest are uniform."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 2000)
    return spark.range(N_ROWS).select(
        "id", key.alias("key"), (row_id % 2).alias("year")
    )


@pytest.fixture
def table(spark):
    return spark.range(1500).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, sparse_lookup])
def test_salted_lookup_matches_unsalted_join(facts, table, join, how):
    expected_df = facts.join(table, "key", how)
    assert rows(
        join(facts, table, "key", how, spread_by="id"), *expected_df.columns
    ) == rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_supports_composite_key(facts, table):
    lookup_df = table.withColumn("year", col("key") % 2)
    expected_df = facts.join(lookup_df, ["key", "year"], "left")
    assert rows(
        lookup(facts, lookup_df, ["key", "year"], spread_by="id"), *expected_df.columns
    ) == rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_partitions(facts, table):
    salt_buckets = hot_keys(facts, "key")()
    assert len(salt_buckets) == 2 and NULL_KEY in salt_buckets
    assert all(20 <= n_buckets <= 35 for n_buckets in salt_buckets.values())
    assert largest_partition_share(facts.join(table, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(facts, table, "key", spread_by="id")) < 1 / 5


@pytest.mark.usefixtures("as_if_large")
def test_number_of_detected_hot_keys_is_not_capped(spark):
    many_keys_df = spark.range(30_000_000).select((col("id") % 3000).alias("key"))
    with configured(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert len(hot_keys(many_keys_df, "key")()) == 3000


@pytest.mark.usefixtures("as_if_large")
def test_salted_totals_match_window_sum_without_partition_skew(facts):
    skewed_key = SkewedKey("key", spread_by="id", hot=hot_keys(facts, "key"))
    salted_df = skewed_key.with_totals(facts, {"total": col("id")}, per=["year"])
    window_total = when(
        col("key").isNotNull(), F.sum("id").over(Window.partitionBy("key", "year"))
    )
    assert rows(salted_df) == rows(facts.withColumn("total", window_total))
    assert largest_partition_share(salted_df) < 1 / 5


def test_lookup_table_is_broadcast_only_within_threshold(spark, facts, table):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(facts, table, "key", spread_by="id")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastHashJoin" not in get_physical_plan(
            lookup(facts, table, "key", spread_by="id")
        )


@pytest.mark.usefixtures("as_if_large")
def test_catalogue_is_broadcast_only_within_size_limit(facts, table, monkeypatch):
    assert "BroadcastHashJoin" in get_physical_plan(facts.join(catalogue(table), "key"))
    monkeypatch.setattr(joins, "CATALOGUE_LIMIT_BYTES", 1000)
    assert "BroadcastHashJoin" not in get_physical_plan(
        facts.join(catalogue(table), "key")
    )
