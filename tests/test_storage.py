"""Tests for scratch folders, versioned tables and CSV round trips."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from orderbook.plans.analytics.linkage import billing_clusters
from orderbook.plans.models.domains import activity_domain_suggestion
from orderbook.sources.schemas import ID, TEXT, build_schema
from orderbook.sources.scratch import (
    Staging,
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
)
from orderbook.sources.sinks import read_csv, write_csv
from orderbook.sources.versioned import AppendOnlyTable, KeyedTable
from tests.compare import rows

SCHEMA = build_schema(key=ID, value=TEXT)


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of-another-job").mkdir(exist_ok=True)
    paths_before = set(checkpoint_dir.iterdir())
    with Staging(spark) as staging:
        assert staging.keep(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize("job", [activity_domain_suggestion, billing_clusters])
def test_scratch_scope_removes_job_files_on_exit(spark, messy, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert job(spark, messy).count() > 0
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "staging")


def test_relative_output_folder_resolves_against_working_directory(spark):
    assert resolve_output_folder(spark, "out") == f"file:{Path.cwd()}/out"


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "odd [name]"), SCHEMA)
    for version, value in ((0, "first"), (1, "second"), (1, "again")):
        table.append(spark.createDataFrame([(1, value)], SCHEMA), version)
    assert rows(table.read()) == [(1, "first", 0), (1, "second", 1)]


def test_keyed_table_replays_changes_across_compacted_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=2)
    snapshots = [
        [(None, "a"), (1, "b"), (2, None)],
        [(None, "A"), (2, None)],
        [(1, "back"), (2, "set")],
        [],
        [(None, None)],
    ]
    changes = [
        rows(table.merge(spark.createDataFrame(snapshot, SCHEMA)))
        for snapshot in snapshots
    ]
    assert [rows(table.read(version)) for version in range(len(snapshots))] == snapshots
    assert changes[1] == [(None, "update", "A"), (1, "delete", None), (2, "keep", None)]
    assert changes[2] == [
        (None, "delete", None),
        (1, "insert", "back"),
        (2, "update", "set"),
    ]
    assert not any("changes/version=0" in path for path in table.read().inputFiles())


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(spark.createDataFrame([(1, "kept")], SCHEMA), 0)
    failing_df = spark.range(100).select(
        col("id").alias("key"), when(col("id") == 99, raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df.toDF("key", "value"), 1)
    assert rows(table.read()) == [(1, "kept")]

    table.commit(spark.createDataFrame([(2, "retried")], SCHEMA), 1)
    assert rows(table.read()) == [(1, "kept"), (2, "retried")]
    with pytest.raises(ValueError, match="already at version"):
        table.commit(spark.createDataFrame([(3, "late")], SCHEMA), 1)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        '"a"',
        'a"',
        "\\",
        'a\\"',
        "\\,",
        ",",
        "a,b",
        "#x",
        "'",
    ]
    texts += ["\n", "\r", "\r\n", "a\rb", "a\r\nb\n", "\n\n", "  x ", "\tx\t"]
    texts += ["e\u0301é😀", "\ufeffx", "a\x00b", "y" * 100_000]
    records = [
        (text, Decimal("-0.000001"), datetime(1753, 1, 1, 2, 3, 4), text)
        for text in texts
    ]
    records += [
        (None, None, None, None),
        ("x", Decimal("9" * 32 + ".999999"), datetime(9999, 12, 31), None),
    ]
    df = spark.createDataFrame(
        records, "first string, amount decimal(38,6), moment timestamp_ntz, last string"
    )
    write_csv(df.repartition(3), str(tmp_path / "csv"))
    assert rows(read_csv(str(tmp_path / "csv"), like=df)) == rows(df)
