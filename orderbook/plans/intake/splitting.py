"""Partition the network's tables into one extract per centre."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, lit

from orderbook.config import Codes
from orderbook.functions.money import zero_if_null
from orderbook.operators.joins import lookup, apply_bloom_filter
from orderbook.operators.schedule import is_unbilled
from orderbook.sources.files import escape_glob
from orderbook.sources.schemas import EXTRACTS, ID, build_schema
from orderbook.sources.scratch import Staging, resolve_output_folder
from orderbook.sources.sinks import read_parquet, replacing, write_parquet
from orderbook.sources.tables import Source, Tables, open_tables

UNSPLIT_TABLES = ("products", "product_families", "code_lists")
SPLIT_TABLES = tuple(
    name for name in EXTRACTS if name not in (*UNSPLIT_TABLES, "user_structures")
)
DOCUMENT_FOREIGN_KEYS = {
    "custom_fields": "entity_id",
    "action_links": "doc_id",
    "enrolment_links": "doc_id",
}


def centre_extracts(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Write a self-contained extract per centre for reporting on any year, and return control counts.

    Each extract contains the centre's documents with their lines, fields, links, actions and parties,
    and the instalments on its lines. It also includes other centres' lines, with their headers, if
    those instalments reference them or they credit one of the centre's lines.
    Rows are written to ``centre_extracts/table=<name>/centre=<id>``; catalogue tables are not partitioned.
    All tables are replaced together, once every write has completed.
    """
    tables = open_tables(spark, source)
    with replacing(spark, _folder(spark, output_dir)) as folder, Staging(
        spark
    ) as staging:
        _write_split_tables(tables, folder, staging)
        for name in UNSPLIT_TABLES:
            write_parquet(tables[name], f"{folder}/table={name}")

    def read_ids(name: str) -> DataFrame:
        df = _read_stored_table(spark, output_dir, name)
        first_column = df[0].cast("decimal(28,0)").alias("id")
        return df.select(
            col("centre").alias("structure_id"),
            lit(name).alias("table_name"),
            first_column,
        )

    # Add a null-id placeholder per centre and table, so that empty partitions appear in the counts.
    centres = read_ids("billing_docs").select("structure_id").distinct()
    placeholders = centres.select(
        "structure_id", explode(lit(list(SPLIT_TABLES))), lit(None)
    )
    grouped_ids = reduce(
        DataFrame.union, [*map(read_ids, SPLIT_TABLES), placeholders]
    ).groupBy("structure_id", "table_name")
    return grouped_ids.agg(
        count("id").alias("n_rows"), zero_if_null(F.sum("id")).alias("id_sum")
    )


def open_centre_extract(
    spark: SparkSession, output_dir: str, structure: int, codes: Codes | None = None
) -> Tables:
    """Open one centre's extract as a source for any job that does not need user access grants."""

    def open_table(name: str) -> DataFrame:
        df = _read_stored_table(spark, output_dir, name)
        return (
            df if name in UNSPLIT_TABLES else df.filter(col("centre") == structure)
        ).drop("centre")

    return Tables(open_table, codes)


def _write_split_tables(tables: Tables, folder: str, staging: Staging) -> None:
    """Write each table in ``SPLIT_TABLES`` partitioned by centre.

    Headers, lines and instalments are shuffled only to look up their centres, so each task writes
    one file per centre. Lines and headers needed from other centres are fetched separately by id.
    """

    def write_partitioned(name: str, *dfs: DataFrame) -> DataFrame:
        combined = reduce(
            DataFrame.union,
            (df.select(*EXTRACTS[name].schema.names, "centre") for df in dfs),
        )
        write_parquet(combined, f"{folder}/table={name}", "centre")
        return read_parquet(f"{folder}/table={name}", like=combined)

    def write_rebalanced(name: str, df: DataFrame) -> DataFrame:
        # Rebalance to split large centres across tasks and avoid many small files for small centres.
        return write_partitioned(name, df.hint("rebalance", "centre"))

    def fetch_referenced_rows(name: str, *references: DataFrame) -> DataFrame:
        (key,) = EXTRACTS[name].key
        referenced_keys = staging.keep(
            reduce(DataFrame.union, references).toDF(key, "centre").dropna().distinct()
        )
        return apply_bloom_filter(tables[name], key, referenced_keys.select(key)).join(
            referenced_keys, key
        )

    def with_centre(
        df: DataFrame,
        name: str,
        join_key: str,
        centre_lookup: DataFrame,
        how: str,
        alias: str,
    ) -> DataFrame:
        spread_by = EXTRACTS[name].key or df.columns
        hot_keys = tables.hot_keys(name, join_key)
        return lookup(
            df,
            centre_lookup.toDF(join_key, alias),
            join_key,
            how,
            spread_by=spread_by,
            hot=hot_keys,
        )

    def get_cross_centre_refs(
        df: DataFrame, key: str, owner_col: str, target_col: str
    ) -> DataFrame:
        return df.filter(~col(target_col).eqNullSafe(col(owner_col))).select(
            key, target_col
        )

    own_headers = tables.billing_docs.withColumn("centre", col("structure_id")).dropna(
        subset="centre"
    )
    doc_centres = own_headers.select("doc_id", "centre")
    lines = staging.keep(
        with_centre(
            tables.billing_lines,
            "billing_lines",
            "doc_id",
            doc_centres,
            "left",
            "centre",
        )
    )
    line_centres = lines.select("line_id", "centre").dropna()

    billed = tables.instalments.filter(~is_unbilled())
    unbilled = tables.instalments.filter(is_unbilled())
    billed = with_centre(
        billed, "instalments", "invoice_line_id", line_centres, "left", "biller"
    )
    instalments = billed.unionByName(unbilled, allowMissingColumns=True)
    instalments = staging.keep(
        with_centre(
            instalments, "instalments", "order_line_id", line_centres, "left", "orderer"
        )
    )
    centres = array_distinct(array("orderer", "biller"))
    write_partitioned(
        "instalments",
        instalments.withColumn("centre", explode(centres)).dropna(subset="centre"),
    )

    credit_lines = lines.dropna(subset="source_line_id")
    credited_centres = apply_bloom_filter(
        line_centres, "line_id", credit_lines.select("source_line_id")
    )
    credit_lines = with_centre(
        credit_lines,
        "billing_lines",
        "source_line_id",
        credited_centres,
        "inner",
        "credited",
    )
    references = [
        get_cross_centre_refs(credit_lines, "line_id", "centre", target_col="credited"),
        get_cross_centre_refs(
            instalments, "order_line_id", "orderer", target_col="biller"
        ),
        get_cross_centre_refs(
            instalments, "invoice_line_id", "biller", target_col="orderer"
        ),
    ]
    cross_centre_lines = staging.keep(
        fetch_referenced_rows("billing_lines", *references)
    )
    cross_centre_headers = staging.keep(
        fetch_referenced_rows(
            "billing_docs", cross_centre_lines.select("doc_id", "centre")
        )
    )
    write_partitioned(
        "billing_lines", lines.dropna(subset="centre"), cross_centre_lines
    )
    write_partitioned("billing_docs", own_headers, cross_centre_headers)

    child_tables = {
        name: write_rebalanced(
            name,
            with_centre(
                tables[name], name, foreign_key, doc_centres, "inner", "centre"
            ),
        )
        for name, foreign_key in DOCUMENT_FOREIGN_KEYS.items()
    }
    action_refs = child_tables["action_links"].select("action_id", "centre")
    write_rebalanced(
        "training_actions", fetch_referenced_rows("training_actions", action_refs)
    )
    party_id = explode(array("author_id", "customer_id", "payer_id"))
    write_rebalanced(
        "parties",
        fetch_referenced_rows("parties", own_headers.select(party_id, "centre")),
    )


def _read_stored_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    schema = build_schema(
        **{field.name: field.dataType for field in EXTRACTS[name].schema}, centre=ID
    )
    return spark.read.schema(schema).parquet(
        escape_glob(f"{_folder(spark, output_dir)}/table={name}")
    )


def _folder(spark: SparkSession, output_dir: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/centre_extracts"
