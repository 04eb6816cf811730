"""Helpers for building checkpointed stream writers and running them with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderbook.sources.scratch import Staging
from orderbook.sources.versioned import KeyedTable

# State grows with the data, so use RocksDB to store it on disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchTransform = Callable[[DataFrame, Staging], DataFrame]


def build_append_writer(
    stream_df: DataFrame, folder: str, name: str
) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table ``<folder>/<name>``."""
    checkpoint = f"{folder}/checkpoints/{name}"
    return stream_df.writeStream.format("parquet").options(
        path=f"{folder}/{name}", checkpointLocation=checkpoint
    )


def build_upsert_writer(
    stream_df: DataFrame, table: KeyedTable, transform: BatchTransform | None = None
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into ``table`` exactly once, using the batch ID as the version.

    ``transform`` takes a micro-batch and a staging area scoped to it, and returns the changes to commit.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.latest_version():
            # A replayed batch is already committed, but Spark must still execute it to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with Staging(stream_df.sparkSession) as staging:
            table.commit(
                batch_df if transform is None else transform(batch_df, staging),
                batch_id,
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        with _use_default_conf(spark, STATE_STORE_CONF):
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in writers
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A streaming query copies them at startup."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
