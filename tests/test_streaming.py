"""Tests that streaming jobs converge to the batch result regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderbook import Tables
from orderbook.crosscheck import build_sql
from orderbook.jobs import all_jobs
from orderbook.sources.versioned import AppendOnlyTable
from orderbook.streaming.ledger import stream_order_ledger
from orderbook.streaming.matching import (
    stream_invoice_matching,
    pending_instalments_table,
)
from orderbook.streaming.runner import STATE_STORE_CONF
from orderbook.streaming.schedules import stream_overscheduled_lines
from tests.builders import (
    add_parquet_file,
    instalment,
    invoice,
    line,
    assign_instalment_ids,
    order,
)
from tests.compare import assert_matches_sql, rows
from tests.messy import generate_messy_tables
from tests.running import configured

STREAMED_TABLES = {
    "stream_order_ledger": ["instalments"],
    "stream_monthly_schedule": ["instalments"],
    "stream_overscheduled_lines": ["instalments"],
    "stream_enrolment_counts": ["enrolment_links"],
    "stream_invoice_matching": ["instalments", "billing_lines"],
    "stream_custom_field_checks": ["custom_fields"],
}


def simulate_crash_before_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit so that Spark replays a micro-batch it has already written."""
    commit_dirs = list(output_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    spark, extracts, tmp_path, name, streamed
):
    tables = generate_messy_tables(seed=2)
    source = extracts(
        **{
            table: table_rows
            for table, table_rows in tables.items()
            if table not in streamed
        }
    )
    for table in streamed:
        random.Random(0).shuffle(tables[table])

    def add_chunks_and_run(*chunk_ids):
        for table in streamed:
            for chunk_id in chunk_ids:
                add_parquet_file(source, table, tables[table][chunk_id::4])
        return all_jobs()[name](
            spark,
            Tables.from_folder(spark, source, files_per_batch=2),
            output_dir=str(tmp_path),
        )

    assert_matches_sql(add_chunks_and_run(0, 1, 2), build_sql(name), source)
    simulate_crash_before_last_commit(tmp_path)
    assert assert_matches_sql(add_chunks_and_run(3), build_sql(name), source) > 0
    assert_matches_sql(add_chunks_and_run(), build_sql(name), source)
    assert spark.streams.active == []
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_matching_recovers_from_failure_between_table_writes(
    spark, extracts, tmp_path, monkeypatch
):
    source = extracts(
        instalments=assign_instalment_ids([instalment(1, 5, 10), instalment(1, 6, 20)])
    )
    assert stream_invoice_matching(spark, source, output_dir=str(tmp_path)).count() == 0
    add_parquet_file(source, "billing_lines", [line(5, None)])

    original_append = AppendOnlyTable.append

    def fail_on_matches_append(table, df, version):
        if table._path.endswith("matches"):
            raise OSError("storage is away")
        original_append(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(AppendOnlyTable, "append", fail_on_matches_append)
        stream_invoice_matching(spark, source, output_dir=str(tmp_path))
    matches_df = stream_invoice_matching(spark, source, output_dir=str(tmp_path))
    assert rows(
        matches_df, "instalment_id", "invoice_line_id", "invoice_id", "line_amount"
    ) == [(1, 5, None, None)]


def test_matches_small_batch_against_large_line_history(spark, extracts, tmp_path):
    source = extracts(
        billing_lines=[line(n, n // 2, n) for n in range(20_000)],
        instalments=assign_instalment_ids(
            [instalment(1, 15, 1), instalment(1, 15, 2), instalment(1, -1, 3)]
        ),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        matches_df = stream_invoice_matching(spark, source, output_dir=str(tmp_path))
    assert rows(matches_df, "instalment_id", "invoice_id", "line_amount") == [
        (1, 7, 15),
        (2, 7, 15),
    ]


def test_pending_instalments_shrink_and_late_batch_avoids_full_scan(
    spark, extracts, tmp_path
):
    rng = random.Random(0)
    output_dir = str(tmp_path)
    n_batches = 32
    batch_size = 20_000
    source = extracts()
    add_parquet_file(
        source,
        "instalments",
        assign_instalment_ids(
            [instalment(1, batch * batch_size, batch) for batch in range(n_batches)]
        ),
    )
    for batch in range(1, n_batches):
        line_ids = range(batch * batch_size, (batch + 1) * batch_size)
        add_parquet_file(
            source,
            "billing_lines",
            [line(line_id, rng.getrandbits(62)) for line_id in line_ids],
        )

    def run_matching():
        return stream_invoice_matching(
            spark,
            Tables.from_folder(spark, source, files_per_batch=1),
            output_dir=output_dir,
        )

    assert run_matching().count() == n_batches - 1
    pending_table = pending_instalments_table(spark, output_dir)
    assert [pending_table.read(version).count() for version in (1, 10, 20, 31)] == [
        31,
        22,
        12,
        1,
    ]
    assert spark.read.parquet(*pending_table.read().inputFiles()).count() == 1

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    add_parquet_file(
        source,
        "instalments",
        assign_instalment_ids(
            [instalment(1, 2 * batch_size + 5, 1), instalment(1, 30 * batch_size, 2)],
            first_id=100,
        ),
    )
    # Disable vectored reads, which Hadoop's FileSystem statistics do not count.
    with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_bytes_read()
        matches_df = run_matching()
        bytes_read = get_bytes_read() - bytes_before
    line_files = tmp_path.glob("invoice_matching/lines/changes/*/*.parquet")
    assert batch_size < bytes_read < sum(file.stat().st_size for file in line_files) / 4
    assert matches_df.count() == n_batches + 1


def test_new_instalment_upserts_only_rows_for_its_invoice_line(
    spark, extracts, tmp_path
):
    source = extracts(
        billing_docs=[order(1), order(2), invoice(3, paid_amount=60)],
        billing_lines=[line(1, 1), line(2, 2), line(31, 3, 100), line(32, 3, 8)],
        instalments=assign_instalment_ids(
            [instalment(1, 31, 70), instalment(1, 32, 8), instalment(1, None, 9)]
        ),
    )
    unchanged = [(1, None, 9, 0, 0), (1, 32, 8, 8, 30)]
    assert set(rows(stream_order_ledger(spark, source, output_dir=str(tmp_path)))) == {
        *unchanged,
        (1, 31, 70, 100, 30),
    }

    add_parquet_file(
        source,
        "instalments",
        assign_instalment_ids([instalment(2, 31, 30)], first_id=4),
    )
    upserted = [(1, 31, 70, 50, 15), (2, 31, 30, 50, 15)]
    assert set(rows(stream_order_ledger(spark, source, output_dir=str(tmp_path)))) == {
        *unchanged,
        *upserted,
    }
    assert spark.read.parquet(
        f"{tmp_path}/streamed_ledger/2024/changes/version=1"
    ).count() == len(upserted)


def test_overscheduled_alert_is_raised_updated_cleared_and_raised_again(
    spark, extracts, tmp_path
):
    source = extracts(billing_docs=[order(1)], billing_lines=[line(11, 1, 100)])
    for batch, (amount, expected_excess) in enumerate(
        [(100, []), (5, [(5,)]), (2, [(7,)]), (-7, []), (1, [(1,)])]
    ):
        add_parquet_file(
            source,
            "instalments",
            assign_instalment_ids([instalment(11, None, amount)], first_id=batch),
        )
        assert (
            rows(
                stream_overscheduled_lines(spark, source, output_dir=str(tmp_path)),
                "excess",
            )
            == expected_excess
        )
