"""SparkSession setup for the CLI, and helpers for running jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import Context, copy_context
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from leadmill.sources import files

# Performance and stability tuning only; results don't depend on these settings.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a batch that is too large to broadcast still prefilter a table scan with a Bloom filter.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128MB",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "512MB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Wide projections over CSV dumps generate methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with `SPARK_CONF` and any `overrides`.

    The master URL and resources come from spark-submit.
    """
    conf = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("leadmill").config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it where it isn't installed."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        # Create the archive outside any scratch scope, as executors that start later still need it.
        archive_path = (
            f"{Context().run(files.scratch_folder, spark, 'code')}/leadmill-tasks.zip"
        )
        files.create(spark, archive_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
