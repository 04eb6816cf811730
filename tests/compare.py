"""Helpers to compare job output with a DuckDB reference query, collect rows and inspect query plans."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` and the query have the same columns, types and rows, and return the row count.

    Row order is ignored. Floating-point columns are compared with a tolerance; all others must match exactly.
    """
    actual = df.toArrow()
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"got\n{actual.schema}\nwanted\n{expected.schema}"
        connection.register("actual", actual.drop_columns(float_columns))
        connection.register("expected", expected.drop_columns(float_columns))
        unexpected = (
            connection.sql("FROM actual EXCEPT ALL FROM expected").limit(3).fetchall()
        )
        missing = (
            connection.sql("FROM expected EXCEPT ALL FROM actual").limit(3).fetchall()
        )
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}\nmissing rows: {missing}"

    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        assert_allclose(
            actual.sort_by(sort_keys)[name],
            expected.sort_by(sort_keys)[name],
            rtol=1e-9,
        )
    return actual.num_rows


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    """Return a row sort key that orders nulls first."""
    return [(value is not None, value) for value in row]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[str, set[str], int]]:
    """Execute a small DataFrame and return each shuffle's partitioning, columns and row count.

    The query must be planned with adaptive query execution (AQE) disabled.
    """
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append(
                (
                    node.outputPartitioning().toString(),
                    set(node.schema().fieldNames()),
                    n_rows,
                )
            )
    return stats


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
