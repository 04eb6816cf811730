"""Incremental enrolment counts per order, from a stream of enrolment links that contains duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderbook.functions.money import zero_if_null
from orderbook.sources.schemas import ID, build_schema
from orderbook.sources.scratch import Staging, resolve_output_folder
from orderbook.sources.tables import Source, open_tables
from orderbook.sources.versioned import KeyedTable, build_id_filter
from orderbook.streaming.runner import run_available_now, build_upsert_writer

ENROLMENT_LINK_KEY = ["doc_id", "enrolment_id"]
COUNT_COLUMNS = ("n_links", "n_enrolments")


def stream_enrolment_counts(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Update the link and distinct enrolment counts per document, and return the stored counts.

    Deduplication state is keyed by document and enrolment rather than stored as one set per document,
    so a framework order's state is distributed across all tasks. Duplicates are pre-aggregated before the shuffle.
    """
    folder = resolve_output_folder(spark, output_dir)
    seen_table = KeyedTable(
        spark,
        f"{folder}/seen_enrolments",
        build_schema(doc_id=ID, enrolment_id=ID),
        ENROLMENT_LINK_KEY[::-1],
    )
    counts_schema = build_schema(doc_id=ID, **dict.fromkeys(COUNT_COLUMNS, ID))
    counts_table = KeyedTable(
        spark, f"{folder}/enrolment_counts", counts_schema, ["doc_id"]
    )

    def update_counts(links: DataFrame, staging: Staging) -> DataFrame:
        previous_version = counts_table.latest_version()
        link_counts = staging.keep(
            links.groupBy(*ENROLMENT_LINK_KEY).agg(count("*").alias("n_links"))
        )
        seen_keys = seen_table.read(
            previous_version,
            build_id_filter(link_counts.select("enrolment_id"), spread_by="doc_id"),
        )
        new_keys = staging.keep(
            link_counts.select(*ENROLMENT_LINK_KEY)
            .dropna()
            .join(seen_keys, ENROLMENT_LINK_KEY, "left_anti")
        )
        seen_table.commit_once(new_keys, previous_version + 1)
        return (
            counts_table.read(
                previous_version,
                build_id_filter(link_counts.select("doc_id"), spread_by="version"),
            )
            .unionByName(link_counts, allowMissingColumns=True)
            .unionByName(
                new_keys.withColumn("n_enrolments", lit(1)), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(*(zero_if_null(F.sum(name)).alias(name) for name in COUNT_COLUMNS))
        )

    links = (
        open_tables(spark, source)
        .stream("enrolment_links")
        .filter(col("doc_id").isNotNull())
    )
    run_available_now(spark, build_upsert_writer(links, counts_table, update_counts))
    return counts_table.read()
