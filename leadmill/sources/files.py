"""Small-file I/O and scratch directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def file_name(uri: Column) -> Column:
    """Extract the decoded file name from the percent-encoded URI reported by a file scan."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's immediate children."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return {status.getPath().getName() for status in file_system.listStatus(path)}


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into driver memory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_line(spark: SparkSession, location: str) -> bytes:
    """Return a file's first non-empty line, reading at most 64 KiB of decompressed data."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        hadoop = spark._jvm.org.apache.hadoop
        codec = hadoop.io.compress.CompressionCodecFactory(
            file_system.getConf()
        ).getCodec(path)
        head = bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(1 << 16)
        )
    return next(filter(None, head.removeprefix(BOM_UTF8).splitlines()), b"")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, location))


def create_json(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically write a small JSON file using `create`."""
    create(spark, location, json.dumps(content, indent=1, default=str).encode())


def read_latest_record(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the highest-numbered JSON file in a directory, or return None if there is none."""
    location = last_match(spark, f"{folder}/*.json")
    return read_json(spark, location) if location else None


def append_record(spark: SparkSession, folder: str, content: Mapping[str, Any]) -> None:
    """Atomically create the next numbered JSON file in a directory, storing the number as `run`."""
    run_number = (read_latest_record(spark, folder) or {}).get("run", 0) + 1
    create_json(
        spark, f"{folder}/{run_number:08d}.json", {"run": run_number, **content}
    )


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Raise `FileExistsError` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, tmp_path = _resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    with closing(file_system.create(tmp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(path) or not file_system.rename(tmp_path, path):
        file_system.delete(tmp_path, False)
        raise FileExistsError(location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Raise `OSError` if the target exists or the rename fails."""
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"Could not move {source} to {target}")


def replace_content(spark: SparkSession, location: str, draft: str) -> None:
    """Overwrite a file with a staged file on the same file system. Atomic on HDFS."""
    hadoop, (_, path) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, location
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(hadoop.Path(qualify_path(spark, draft)), path, options)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory under `parent` and delete it on exit."""
    location = f"{parent}/draft-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on the cluster's shared storage.

    It is deleted when the enclosing `scratch_scope` exits or, without one, at application exit.
    """
    location = f"{_get_shared_dir(spark)}/leadmill-{purpose}-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    if scope := _scratch_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so long runs don't fill shared storage."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, optionally in another session.

    The copy survives executor loss, truncates the lineage and gives the planner accurate size
    statistics.
    """
    spark = session or rows.sparkSession
    location = scratch_folder(spark, "step")
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadmill-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
