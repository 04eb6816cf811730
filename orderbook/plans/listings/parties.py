"""Party listings and the centres a user is authorised to access."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from orderbook.operators.codes import decode
from orderbook.operators.scope import get_granted_structures
from orderbook.sources.tables import Source, open_tables


def party_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each party's addressee (person name, else company name) and registration number (empty if null)."""
    return open_tables(spark, source).parties.select(
        "party_id",
        coalesce("person_name", "company_name").alias("addressee"),
        coalesce("registration_no", lit("")).alias("registration_no"),
    )


def party_category_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each party's category code, or null if the category is unknown."""
    tables = open_tables(spark, source)
    decoded = decode(
        tables, tables.parties, "constant", "category_id", category_code="code"
    )
    return decoded.select("party_id", "category_id", "category_code")


def centre_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct parties referenced as author, customer or payer in each centre's documents."""
    headers = open_tables(spark, source).billing_docs
    role_dfs = (
        headers.select("structure_id", f"{role}_id")
        for role in ("author", "customer", "payer")
    )
    return (
        reduce(DataFrame.union, role_dfs)
        .toDF("structure_id", "party_id")
        .dropna(subset="party_id")
        .distinct()
    )


def user_centres(spark: SparkSession, source: Source, *, user: int) -> DataFrame:
    """Return the centres a user can access, with the document count of each."""
    tables = open_tables(spark, source)
    doc_counts = tables.billing_docs.groupBy("structure_id").agg(
        count("*").alias("n_documents")
    )
    return (
        get_granted_structures(tables, user)
        .join(doc_counts, "structure_id", "left")
        .fillna({"n_documents": 0})
    )
