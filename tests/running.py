"""Test helpers for running jobs concurrently or with Spark config overrides."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from orderbook import trials
from orderbook.jobs import Job, all_jobs

# Force small tables through the large-table code paths: shuffle joins, salting and many partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_job_with_sample_params(name: str) -> Job:
    """Return the named job with sample values for any required parameters."""
    return getattr(trials, name, all_jobs()[name])


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` concurrently with the ``name`` of each selected test that uses the requesting fixture.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    Each test then reads its result or exception from its own completed future.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}
