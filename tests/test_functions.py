"""Tests comparing monetary arithmetic with exact fractions, and text keys with Python's Unicode tables."""

import random
import unicodedata
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from orderbook.functions.money import divide, prorate


def round_to_six_decimals(value: Fraction) -> Fraction:
    """Round to six decimal places, with ties rounded away from zero."""
    millionths = int(abs(value) * 10**6 + Fraction(1, 2))
    return Fraction(millionths if value >= 0 else -millionths, 10**6)


def random_amount(rng: random.Random, scale: int = 2) -> Decimal:
    limit = 10 ** rng.randint(1, 16 + scale) - 1
    return Decimal(rng.randint(-limit, limit)).scaleb(-scale)


def test_division_is_rounded_once(spark):
    rng = random.Random(0)
    boundary_cases = [
        (Decimal(amount), n_parts)
        for amount in ("0.01", "-0.01")
        for n_parts in (32, 19999, 20000, 20001)
    ]
    cases = boundary_cases + [
        (random_amount(rng), rng.randint(1, 10 ** rng.randint(0, 12)))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(cases, "amount decimal(18,2), parts long")
    for amount, n_parts, share in df.withColumn(
        "share", divide(col("amount"), col("parts"))
    ).collect():
        assert share == round_to_six_decimals(Fraction(amount) / n_parts)


def test_proration_is_rounded_once_and_falls_back_to_equal_split(spark):
    rng = random.Random(1)
    cases = [
        (Decimal("0.000001"), Decimal("0.50"), Decimal("1.00")),
        (Decimal(10), Decimal(5), Decimal(0)),
    ]
    for _ in range(3000):
        weight = random_amount(rng)
        cases.append(
            (
                random_amount(rng, 6),
                weight,
                weight + random_amount(rng) + random_amount(rng),
            )
        )
    df = spark.createDataFrame(
        cases, "amount decimal(38,6), weight decimal(18,2), whole decimal(28,2)"
    )
    shares_df = df.withColumn(
        "share", prorate(col("amount"), col("weight"), col("whole"), lit(3))
    )
    for amount, weight, total_weight, share in shares_df.collect():
        ratio = (
            Fraction(weight) / Fraction(total_weight)
            if total_weight
            else Fraction(1, 3)
        )
        assert share == round_to_six_decimals(Fraction(amount) * ratio)
