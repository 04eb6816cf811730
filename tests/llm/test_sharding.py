"""Tests for sharding: size balance, slot numbering, duplicate co-location and range boundaries."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from orderbook.llm import sharding
from orderbook.llm.sharding import (
    MAX_LOAD_FACTOR,
    with_shard_key_and_size,
    assign_shards,
    choose_splitters,
    write_shards,
)
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)
from tests.running import configured


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed documents: a third of the rows share one text, and many others are duplicate pairs."""
    rng = random.Random(0)
    texts = [generate_text(rng, round(rng.lognormvariate(3, 1))) for _ in range(3000)]
    return documents(
        spark,
        texts
        + [f"pair {n // 2}" for n in range(1000)]
        + [generate_text(rng, 40)] * 2000,
    )


@pytest.mark.usefixtures("as_if_large")
def test_shards_are_balanced_within_one_record_and_split_only_large_groups(skewed):
    sharded_df = assign_shards(with_shard_key_and_size(skewed))
    total_bytes, max_record_bytes = sharded_df.agg(F.sum("size"), F.max("size")).first()
    shard_sizes = dict(rows(sharded_df.groupBy("shard").sum("size")))
    assert list(shard_sizes) == list(range(24)) and all(
        abs(size - total_bytes / 24) <= max_record_bytes
        for size in shard_sizes.values()
    )
    assert_contiguous_slots(sharded_df)
    text_counts_df = sharded_df.groupBy("text").agg(
        count("*").alias("n_rows"), count_distinct("shard").alias("n_shards")
    )
    assert rows(text_counts_df.filter("n_shards > 1"), "n_rows") == [(2000,)]


def test_shards_match_cumulative_sum_reference_and_colocate_groups_that_fit(spark):
    rng = random.Random(1)
    group_sizes = [1] * 300 + [2] * 50 + [10, 30, 60, 90, 120, 150, 600]
    records_df = with_shard_key_and_size(
        documents(
            spark,
            [
                text
                for n in group_sizes
                for text in [generate_text(rng, rng.randint(20, 30))] * n
            ],
        )
    )
    sorted_rows = rows(records_df, "shard_key", "doc_id", "size")
    total_bytes = sum(row[2] for row in sorted_rows)
    byte_offset = 0
    n_slots = Counter()
    expected = []
    actual = rows(
        assign_shards(records_df, n_shards=7), "shard_key", "doc_id", "shard", "slot"
    )
    for key, group in groupby(sorted_rows, key=lambda row: row[0]):
        _, doc_ids, sizes = zip(*group, strict=True)
        fits_in_shard = sum(sizes) <= total_bytes / 7
        for i, doc_id in enumerate(doc_ids):
            shard = int(
                (
                    byte_offset
                    + (sum(sizes) / 2 if fits_in_shard else (i + 0.5) * sizes[0])
                )
                / total_bytes
                * 7
            )
            expected.append((key, doc_id, shard, n_slots[shard]))
            n_slots[shard] += 1
        byte_offset += sum(sizes)
        assert (
            (len({row[2] for row in actual if row[0] == key}) == 1)
            == fits_in_shard
            == (len(sizes) < 600)
        )
    assert actual == expected


def test_shards_are_independent_of_sampling_and_partitioning(spark, skewed):
    expected = rows(
        assign_shards(with_shard_key_and_size(skewed)), "doc_id", "shard", "slot"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "61"}):
        assert (
            rows(
                assign_shards(with_shard_key_and_size(skewed.repartition(5))),
                "doc_id",
                "shard",
                "slot",
            )
            == expected
        )


def test_oversized_ranges_from_undersampling_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 0.5)
    position = struct(
        *(col("id").alias(name) for name in sharding.POSITION_FIELDS)
    ).alias("position")
    size = (
        when(col("id") == 77, 5000).when(col("id") < 100, 20).otherwise(1).alias("size")
    )
    splitters, loads = choose_splitters(
        spark.range(4000).select(position, size, col("id").alias("serial")), 100
    )
    assert (
        len(loads) == len(splitters) + 1 and sum(load.n_rows for load in loads) == 4000
    )
    assert [load.n_bytes for load in loads if load.n_bytes > MAX_LOAD_FACTOR * 100] == [
        5000
    ]


def test_written_shards_contain_all_documents_in_slot_order(spark, skewed, tmp_path):
    write_shards(skewed, str(tmp_path / "shards"), n_shards=5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(skewed, "doc_id", "text")
    for shard in range(5):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_cases = make_edge_case_rows() + [(None, "the same row")] * 500
    sharded_df = assign_shards(
        with_shard_key_and_size(
            with_clashing_columns(create_documents(spark, edge_cases))
        )
    )
    assert rows(sharded_df, "doc_id", "text") == rows(
        create_documents(spark, edge_cases), "doc_id", "text"
    )
    assert rows(sharded_df.filter("doc_id in (1, 2, 7)"), "size", "position") == [
        (8, "theirs"),
        (8, "theirs"),
        (21, "theirs"),
    ]
    assert sharded_df.filter("shard between 0 and 23").count() == len(edge_cases)
    assert_contiguous_slots(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(with_shard_key_and_size(documents(spark, []))).collect() == []
