"""Temporary views and SQL functions that expose the billing tables and lookups to analysts."""

from pyspark.sql import SparkSession

from orderbook.sources.schemas import EXTRACTS
from orderbook.sources.tables import Tables

# Spark inlines these SQL UDFs and plans them as joins, so there is no per-row call overhead.
SQL_FUNCTIONS = (
    """constant_code(id BIGINT) RETURNS STRING
       RETURN (SELECT max(code) FROM code_lists WHERE kind = 'constant' AND entry_id = id)""",
    """constant_label(id BIGINT) RETURNS STRING
       RETURN (SELECT max(label) FROM code_lists WHERE kind = 'constant' AND entry_id = id)""",
    """structures_for_user(id BIGINT) RETURNS TABLE (structure_id BIGINT)
       RETURN SELECT DISTINCT structure_id FROM user_structures WHERE user_id = id AND structure_id IS NOT NULL""",
)


def register_views(spark: SparkSession, tables: Tables) -> None:
    """Register a temporary view for each table, and the functions in ``SQL_FUNCTIONS``."""
    for name in EXTRACTS:
        tables[name].createOrReplaceTempView(name)
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
