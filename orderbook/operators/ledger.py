"""The ledger: scheduled, invoiced and paid amounts per fiscal year, order and invoice line.

Payments are stored on invoice headers, invoiced amounts on invoice lines and the year on instalments,
so allocation takes two steps: a payment is split equally across the invoice's lines, then each line
is split across orders by their instalment count on that line in the year::

    scheduled = repeats * own_amount
    invoiced  = (repeats * line_amount + credit_amount) * n_own / n_sharing
    paid      = (repeats * paid_amount + credit_amount) * n_own / (n_sharing * n_lines)

The order has ``n_own`` instalments totalling ``own_amount`` on the line, out of ``n_sharing`` from all
live orders. The line's amount is ``line_amount`` and its credits total ``credit_amount``. Its invoice
has ``n_lines`` lines and was paid ``paid_amount``.

An order's unbilled instalments form one extra row, with a null line and zero invoiced and paid.

Two legacy quirks are preserved so that figures stay comparable with earlier reports. A line is counted
once per credit line on it (``repeats``), and in full in every year in which it has an instalment. The
audits measure both, and ``proration`` allocates without them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, LongType

from orderbook.functions.money import (
    ALLOCATED_TYPE,
    AMOUNT_COLUMNS,
    amount_sums,
    divide,
    zero_if_null,
)
from orderbook.operators.documents import (
    get_billing_headers,
    get_invoice_lines,
    get_live_orders,
    filter_by_structure,
)
from orderbook.operators.invoicing import aggregate_credits_per_line
from orderbook.operators.schedule import (
    get_instalment_join_key,
    is_unbilled,
    filter_with_fiscal_year,
    filter_by_year,
    filter_by_year_range,
    join_live_orders,
    with_order,
)
from orderbook.sources.tables import Tables

LEDGER_KEY = ("order_id", "invoice_line_id")
LEDGER_COLUMNS = (*LEDGER_KEY, *AMOUNT_COLUMNS)
LEDGER_TYPES = dict.fromkeys(LEDGER_KEY, LongType()) | dict.fromkeys(
    AMOUNT_COLUMNS, DecimalType(38, 6)
)
ALLOCATION_KEY = ("fiscal_year", "order_id", "structure_id", "invoice_line_id")


def build_year_ledger(
    tables: Tables, year: int | None, structure_id: int | None = None
) -> DataFrame:
    """Build the ledger for one fiscal year, with all the columns returned by ``allocate``.

    A structure's ledger contains the rows it invoiced, on any structure's orders, and the unbilled
    rows of its own orders.
    """
    return allocate(
        tables,
        aggregate_order_shares(tables, filter_by_year(tables.instalments, year)),
        structure_id,
    )


def build_year_range_ledger(
    tables: Tables, first_year: int, last_year: int, structure_id: int | None = None
) -> DataFrame:
    """Build the ``build_year_ledger`` rows for an inclusive range of years in one pass over their instalments."""
    return allocate(
        tables,
        aggregate_order_shares(
            tables, filter_by_year_range(tables.instalments, first_year, last_year)
        ),
        structure_id,
    )


def build_all_years_ledger(tables: Tables) -> DataFrame:
    """Build the ledger for all fiscal years in one pass over the instalments."""
    return allocate(
        tables,
        aggregate_order_shares(tables, filter_with_fiscal_year(tables.instalments)),
    )


def build_unbilled_ledger(
    tables: Tables, year: int | None, structure_id: int | None = None
) -> DataFrame:
    """Build only the unbilled rows of a year's ledger, which require no invoice data."""
    headers = filter_by_structure(get_live_orders(tables), structure_id).select(
        "order_id"
    )
    instalments = with_order(
        tables, filter_by_year(tables.instalments, year).filter(is_unbilled()), headers
    )
    zero = lit(0).cast(ALLOCATED_TYPE)
    return instalments.groupBy(*LEDGER_KEY).agg(
        F.sum("amount").cast(ALLOCATED_TYPE).alias("scheduled"),
        zero.alias("invoiced"),
        zero.alias("paid"),
    )


def belongs_to_order_structure() -> Column:
    """Check whether a ledger row is reported under its order's structure: unbilled, or invoiced by that structure."""
    return is_unbilled() | coalesce(
        col("invoice_structure_id") == col("structure_id"), lit(False)
    )


def sum_by_order(ledger: DataFrame) -> DataFrame:
    """Sum the scheduled, invoiced and paid amounts per ``order_id``."""
    return ledger.groupBy("order_id").agg(*amount_sums())


def sum_by_order_and_year(ledger: DataFrame) -> DataFrame:
    """Return one row per ``order_id``, with a ``by_year`` map from fiscal year to the three amount totals."""
    yearly_totals = ledger.groupBy("order_id", "fiscal_year").agg(*amount_sums())
    entries = collect_list(struct("fiscal_year", struct(*AMOUNT_COLUMNS)))
    return yearly_totals.groupBy("order_id").agg(
        map_from_entries(entries).alias("by_year")
    )


def with_year_amounts(tables: Tables, orders: DataFrame, year: int | None) -> DataFrame:
    """Add each order's totals for the year across all invoicing structures; null if it has no ledger rows."""
    return orders.join(
        sum_by_order(build_year_ledger(tables, year)), "order_id", "left"
    )


def aggregate_order_shares(tables: Tables, instalments: DataFrame) -> DataFrame:
    """Count (``n_own``) and sum (``own_amount``) instalments per live order, invoice line and fiscal year."""
    return (
        join_live_orders(tables, instalments, "structure_id")
        .groupBy(*ALLOCATION_KEY)
        .agg(count("*").alias("n_own"), F.sum("amount").alias("own_amount"))
    )


def allocate(
    tables: Tables, order_shares: DataFrame, structure_id: int | None = None
) -> DataFrame:
    """Convert ``aggregate_order_shares`` output to ledger rows. All shares of an invoice line must be present.

    Besides the three amounts, rows keep every term of the formulas, and the ``invoice_id``,
    ``invoice_structure_id`` and ``product_id`` of their line. Spark prunes unused columns.
    """
    line_key = get_instalment_join_key(tables, "invoice_line_id", spread_by="order_id")
    enriched = line_key.with_totals(
        order_shares, {"n_sharing": col("n_own")}, per=["fiscal_year"]
    )
    enriched = line_key.lookup(enriched, _get_billing_lines(tables, structure_id))
    enriched = line_key.lookup(
        enriched, aggregate_credits_per_line(tables.billing_lines, "invoice_line_id")
    )

    is_unbilled_in_scope = (
        is_unbilled()
        if structure_id is None
        else is_unbilled() & (col("structure_id") == structure_id)
    )
    ledger_rows = enriched.filter(is_unbilled_in_scope | col("invoice_id").isNotNull())
    return ledger_rows.withColumns(
        build_allocation_formulas(
            coalesce("n_credits", lit(1)), zero_if_null("credit_amount")
        )
    )


def build_allocation_formulas(
    repeats: Column, credit_amount: Column
) -> dict[str, Column]:
    """Build the scheduled, invoiced and paid expressions from the intermediate columns of ``allocate``."""
    n_own = col("n_own")
    n_sharing = col("n_sharing")
    invoiced = divide((repeats * col("line_amount") + credit_amount) * n_own, n_sharing)
    paid = divide(
        (repeats * col("paid_amount") + credit_amount) * n_own,
        n_sharing * col("n_lines"),
    )
    return {
        "scheduled": (repeats * col("own_amount")).cast(ALLOCATED_TYPE),
        "invoiced": when(is_unbilled(), 0).otherwise(invoiced),
        "paid": when(is_unbilled(), 0).otherwise(paid),
    }


def _get_billing_lines(tables: Tables, structure_id: int | None) -> DataFrame:
    """Return the lines that can bill an instalment, with the header columns needed for allocation."""
    headers = filter_by_structure(get_billing_headers(tables), structure_id).select(
        "invoice_id", col("structure_id").alias("invoice_structure_id"), "paid_amount"
    )
    return get_invoice_lines(
        tables,
        headers,
        col("amount").alias("line_amount"),
        "product_id",
        n_lines=lit(1),
    )
