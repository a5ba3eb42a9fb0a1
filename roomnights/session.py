"""Spark session configuration and helpers for checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so cache the generated code and compile it
    # without the per-session class loader, which only a shared server needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    # A calendar row takes about two bytes in Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # A small shuffle can still write hundreds of date partitions, so keep the write parallel across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is never dropped, so streaming state grows with the number of keys. Store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def open_session(
    app_name: str = "roomnights", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC Spark session. Set the master and resources through ``spark-submit`` or ``settings``.

    This is the only place where the library tunes a session. Tuning does not affect results, and
    user-provided values always take precedence.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    discovery_parallelism = max(
        spark.sparkContext.defaultParallelism, MAX_CONCURRENT_ACTIONS
    )
    defaults = {
        **SQL_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": discovery_parallelism,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="roomnights-")
    sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared checkpoint directory, so they survive executor loss.

    Unlike ``DataFrame.checkpoint``, this gives the planner accurate size statistics. Propagated estimates
    multiply with every join and take minutes to compute after a dozen iterations.
    """
    path = scratch_folder(rows.sparkSession, "checkpoint")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs share the cluster."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
