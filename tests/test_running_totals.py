"""Tests that range-partitioned running totals match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from orderbook.operators.running import with_running_totals
from tests.compare import rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group_by", [["group"], []])
def test_running_totals_match_window_functions(spark, group_by):
    id_col = col("id")
    group = when(id_col % 2 == 0, 5).when(id_col % 7 != 0, id_col % 40)
    amount = when(id_col % 3 == 0, 100).otherwise(F.hash(id_col) % 500)
    df = spark.range(5000).select("id", group.alias("group"), amount.alias("amount"))
    order_by = [desc("amount"), asc("id")]

    totals = {"rank": lit(1), "so_far": col("amount")}
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected_df = df.withColumns(
        {"rank": row_number().over(window), "so_far": F.sum("amount").over(window)}
    )
    assert rows(
        with_running_totals(df, totals, order_by=order_by, group_by=group_by)
    ) == rows(expected_df)
