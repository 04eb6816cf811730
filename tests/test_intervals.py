"""Tests comparing block-based interval overlap detection with a brute-force pairwise check."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from orderbook.operators.intervals import find_overlaps
from tests.compare import rows


@pytest.mark.usefixtures("as_if_large")
def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    intervals = [(-1, 1, date(1753, 1, 1), date(9999, 12, 31))]
    for interval_id in rng.sample(range(10_000), 1500):
        # Use dates around 1970, where epoch day numbers change sign.
        start = date(1969, 1, 1) + timedelta(rng.randrange(700))
        end = start + timedelta(rng.choice([0, 0, 1, 2, 3, 7, 8, 31, 64, 200]))
        intervals.append(
            (interval_id, 0 if interval_id % 3 == 0 else rng.randrange(60), start, end)
        )

    expected = []
    for interval_id, group, start, end in sorted(intervals):
        overlapping_ids = [
            i
            for i, g, s, e in intervals
            if i != interval_id and g == group and s <= end and start <= e
        ]
        if overlapping_ids:
            expected.append(
                (interval_id, group, len(overlapping_ids), min(overlapping_ids))
            )
    df = spark.createDataFrame(
        intervals, "id long, group long, first_day date, last_day date"
    )
    assert rows(find_overlaps(df, ["group"])) == expected


def test_scales_to_group_too_large_for_pairwise_comparison(spark):
    n_rows = 200_000
    first_day = date_add(lit(date(2024, 1, 1)), (col("id") % 100).cast("int"))
    df = spark.range(n_rows).withColumns(
        {"group": lit(1), "first_day": first_day, "last_day": first_day + 100}
    )
    summary_df = find_overlaps(df, ["group"]).groupBy("n_overlaps", "other_id").count()
    assert rows(summary_df) == [(n_rows - 1, 0, n_rows - 1), (n_rows - 1, 1, 1)]
