"""Risk scoring for invoice underpayment and order abandonment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from orderbook.config import DEFAULT_YEAR
from orderbook.functions.documents import is_third_party_funded
from orderbook.operators.custom_fields import get_order_periods
from orderbook.operators.dimensions import with_party
from orderbook.operators.documents import get_invoices, get_orders
from orderbook.operators.invoicing import get_invoice_due_dates
from orderbook.operators.scoring import score_year
from orderbook.sources.tables import Source, Tables, open_tables

# Longer periods come from placeholder dates and do not reflect the real training duration.
MAX_TRAINING_DAYS = 3650


def unpaid_invoice_risk(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score the underpayment risk of each invoice due in a year, training on invoices due earlier.

    Features cover the amount, the payer type, and the payment history of the payer and the centre.
    """
    tables = open_tables(spark, source)
    eligible_invoices = get_invoices(tables).filter(
        (col("total_amount") > 0) & col("paid_amount").isNotNull()
    )
    dated_invoices = eligible_invoices.join(get_invoice_due_dates(tables), "invoice_id")
    features = {
        "log_amount": _log_size(col("total_amount")),
        "funded": is_third_party_funded(),
        "payer_kind": col("payer_kind"),
    }
    history_keys = ["payer_id", "structure_id"]
    dataset = with_party(
        tables,
        dated_invoices,
        "payer",
        _classify_parties(tables),
        "left",
        key="invoice_id",
    ).select(
        "invoice_id",
        (col("paid_amount") < col("total_amount")).alias("short_paid"),
        F.year("due_ts").alias("year"),
        *history_keys,
        *(expr.alias(name) for name, expr in features.items()),
    )
    return score_year(
        dataset,
        year,
        key="invoice_id",
        outcome="short_paid",
        inputs=list(features),
        track_records=history_keys,
    )


def order_abandon_risk(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score the abandonment risk of each order starting in a year, training on orders that started earlier.

    Features cover the course duration and price, amendments, funding, and the customer and payer types.
    """
    tables = open_tables(spark, source)
    codes = tables.codes
    status = col("status_id")
    orders = (
        get_orders(tables)
        .filter(status != codes.superseded_status)
        .join(get_order_periods(tables), "order_id")
    )
    for role in ("customer", "payer"):
        orders = with_party(
            tables, orders, role, _classify_parties(tables), "left", key="order_id"
        )

    days = datediff("end_ts", "start_ts")
    has_valid_duration = coalesce(days.between(0, MAX_TRAINING_DAYS), lit(False))
    features = {
        "has_length": has_valid_duration,
        "log_days": _log_size(when(has_valid_duration, days)),
        "length_in_years": when(has_valid_duration, days / 365),
        "log_amount": _log_size(col("total_amount")),
        "amended": col("version") > 1,
        "funded": is_third_party_funded(),
        "customer_kind": col("customer_kind"),
        "payer_kind": col("payer_kind"),
    }
    dataset = orders.select(
        "order_id",
        (status == codes.abandoned_status).alias("abandoned"),
        F.year("start_ts").alias("year"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    return score_year(
        dataset,
        year,
        key="order_id",
        outcome="abandoned",
        inputs=list(features),
        track_records=[],
    )


def _classify_parties(tables: Tables) -> DataFrame:
    """Derive each party's ``kind``: person, or company with its category id."""
    kind = when(col("company_name").isNull(), "person").otherwise(
        concat_ws(" ", lit("company"), "category_id")
    )
    return tables.parties.select("party_id", kind.alias("kind"))


def _log_size(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as zero."""
    return log1p(greatest(value, lit(0)))
