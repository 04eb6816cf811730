"""Order dimensions: product, training action, enrolments, parties and header labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from orderbook.functions.documents import third_party_flag
from orderbook.functions.money import zero_if_null
from orderbook.operators.codes import decode
from orderbook.operators.joins import lookup
from orderbook.sources.statistics import is_broadcastable, include_null_key
from orderbook.sources.tables import Tables

FAMILY_COLUMNS = ("family_code", "family_label", "subfamily_code", "subfamily_label")
PRODUCT_COLUMNS = ("product_code", "theme_code", "theme_label")
ACTION_COLUMNS = (
    "action_ref",
    "action_label",
    "action_mode",
    "site_code",
    "site_label",
)
HEADER_COLUMNS = (
    "order_ref",
    "version",
    "subject",
    "status_label",
    "internal_ref",
    "external_ref",
    "author_name",
)
PARTY_COLUMNS = (
    "customer_category",
    "customer_registration_no",
    "customer_name",
    "third_party_payer",
    "payer_category",
    "payer_registration_no",
    "payer_name",
)


def join_product_families(tables: Tables) -> DataFrame:
    """Return one row per product and family link, keeping duplicates. The linked family is the subfamily."""
    df = tables.products.withColumnRenamed("code", "product_code").join(
        tables.product_families, "product_id", "left"
    )
    df = decode(
        tables,
        df,
        "family",
        "family_id",
        subfamily_code="code",
        subfamily_label="label",
        up="parent_id",
    )
    df = decode(tables, df, "family", "up", family_code="code", family_label="label")
    df = decode(
        tables, df, "constant", "theme_id", theme_code="code", theme_label="label"
    )
    return df.select("product_id", *FAMILY_COLUMNS, *PRODUCT_COLUMNS)


def get_main_families(tables: Tables) -> DataFrame:
    """Return the lowest main family id per ``product_id`` as ``subfamily_id``, and its parent as ``family_id``."""
    main_links = tables.product_families.filter(col("is_main") == 1)
    subfamilies = main_links.groupBy("product_id").agg(
        F.min("family_id").alias("subfamily_id")
    )
    return decode(tables, subfamilies, "family", "subfamily_id", family_id="parent_id")


def get_first_actions(tables: Tables) -> DataFrame:
    """Return the lowest linked ``action_id`` per ``order_id``, with nulls sorting first."""
    links = tables.action_links.filter(col("doc_id").isNotNull())
    min_action_id = when(count("action_id") == count("*"), F.min("action_id"))
    return links.groupBy(col("doc_id").alias("order_id")).agg(
        min_action_id.alias("action_id")
    )


def with_action(tables: Tables, orders: DataFrame) -> DataFrame:
    """Add ``ACTION_COLUMNS`` for each order's ``action_id``; null if that action is missing."""
    actions = tables.training_actions.withColumnsRenamed(
        {"ref": "action_ref", "label": "action_label"}
    )
    actions = decode(tables, actions, "constant", "status_id", action_mode="label")
    actions = decode(
        tables, actions, "site", "site_id", site_code="code", site_label="label"
    )
    # Treat null as a hot key: unlinked orders also have a null action, which the link table's statistics miss.
    hot_keys = include_null_key(tables.hot_keys("action_links", "action_id"))
    return lookup(
        orders,
        actions.select("action_id", *ACTION_COLUMNS),
        "action_id",
        spread_by="order_id",
        hot=hot_keys,
    )


def with_enrolment_count(tables: Tables, orders: DataFrame) -> DataFrame:
    """Add each order's enrolment link count, including duplicates; 0 if it has none."""
    counts = tables.enrolment_links.groupBy(col("doc_id").alias("order_id")).agg(
        count("*").alias("n_links")
    )
    return (
        orders.join(counts, "order_id", "left")
        .withColumn("enrolment_count", zero_if_null("n_links"))
        .drop("n_links")
    )


def resolve_parties(tables: Tables) -> DataFrame:
    """Return each party's ``category``, ``registration_no`` and ``name``, for both companies and people.

    A party without a registration number is in the unregistered category, even if it is a company.
    """
    parties = decode(
        tables, tables.parties, "constant", "category_id", code="code", label="label"
    )
    category_label = concat("code", lit(" - "), "label")
    category = when(
        col("registration_no").isNull(), tables.codes.unregistered_category
    ).otherwise(category_label)
    return parties.select(
        "party_id",
        category.alias("category"),
        coalesce("registration_no", lit("")).alias("registration_no"),
        coalesce("company_name", "person_name").alias("name"),
    )


def with_party(
    tables: Tables,
    headers: DataFrame,
    role: str,
    parties: DataFrame,
    how: str,
    *,
    key: str,
) -> DataFrame:
    """Join ``parties`` on ``<role>_id``, prefixing its columns with ``role``.

    ``key`` is the id column of ``headers``.
    """
    join_key = f"{role}_id"
    role_parties = parties.withColumnsRenamed(
        {name: f"{role}_{name}" for name in parties.columns} | {"party_id": join_key}
    )
    if not is_broadcastable(parties):
        # Force a sort-merge join: Spark underestimates narrow projections of a large table and would broadcast one per role.
        role_parties = role_parties.hint("merge")
    return lookup(
        headers,
        role_parties,
        join_key,
        how,
        spread_by=key,
        hot=tables.hot_keys("billing_docs", join_key),
    )


def with_parties(tables: Tables, orders: DataFrame) -> DataFrame:
    """Add ``PARTY_COLUMNS``, dropping the orders whose customer or payer does not exist."""
    parties = resolve_parties(tables)
    for role in ("customer", "payer"):
        orders = with_party(tables, orders, role, parties, "inner", key="order_id")
    return orders.withColumn("third_party_payer", third_party_flag(tables.codes))


def with_header_labels(tables: Tables, orders: DataFrame) -> DataFrame:
    """Add ``structure_code`` and the remaining ``HEADER_COLUMNS``. The author's name is always ``person_name``."""
    authors = tables.parties.select("party_id", col("person_name").alias("name"))
    df = with_party(tables, orders, "author", authors, "left", key="order_id")
    df = decode(tables, df, "structure", "structure_id", structure_code="code")
    df = decode(tables, df, "constant", "status_id", status_label="label")
    return df.withColumnRenamed("ref", "order_ref")
