"""Exact decimal arithmetic for money. Inputs have two decimal places, and allocated amounts have six."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

TOTAL_TYPE = "decimal(38,2)"
ALLOCATED_TYPE = "decimal(38,6)"

AMOUNT_COLUMNS = ("scheduled", "invoiced", "paid")


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def total(amount: Column | str, *, where: Column | None = None) -> Column:
    """Sum amounts to two decimal places, returning zero if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return zero_if_null(F.sum(amount if where is None else when(where, amount))).cast(
        TOTAL_TYPE
    )


def amount_sums() -> list[Column]:
    """Return sum aggregates for scheduled, invoiced and paid. Each is null if it has no non-null values."""
    return [F.sum(name).alias(name) for name in AMOUNT_COLUMNS]


def divide(amount: Column, divisor: Column) -> Column:
    """Divide ``amount`` by ``divisor``, rounding once to six decimal places (half away from zero).

    A maximum-precision dividend makes Spark round the quotient directly to six decimal places. Most
    divisors are 1, so that case skips the expensive decimal division.
    """
    dividend = amount.cast(ALLOCATED_TYPE)
    return when(divisor == 1, dividend).otherwise(
        (dividend / divisor).cast(ALLOCATED_TYPE)
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("decimal(38,0)")


def prorate(
    amount: Column, weight: Column, total_weight: Column, n_parts: Column
) -> Column:
    """Allocate ``amount`` in proportion to a monetary weight, or equally if the weights sum to zero.

    Weights are first converted to integer cents, because a product with eight decimal places would be rounded
    before the division. If the product could overflow, the evenly divisible part is allocated separately.
    """
    weight_cents = to_cents(weight)
    total_cents = to_cents(total_weight)
    remainder = amount % (total_cents * lit(Decimal("0.000001")))
    return (
        when((n_parts == 1) | (total_weight == 0), divide(amount, n_parts))
        .when(F.abs(amount) < 10**14, divide(amount * weight_cents, total_cents))
        .otherwise(
            divide(amount - remainder, total_cents) * weight_cents
            + divide(remainder * weight_cents, total_cents)
        )
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if either is null or the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
