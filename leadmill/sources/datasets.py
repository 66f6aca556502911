"""Parquet tables with atomic commits.

Spark's overwrite mode clears the directory before writing, so an application failure loses both the
old and the new data. Here each write goes to a new subdirectory, and a small versioned commit file
then lists the active data files:

    <location>/data/00000002-5f1c09ab/part-...
    <location>/commits/00000002.json

Readers use the latest commit. Older files are retained for in-flight readers; `superseded_files`
lists them for retention cleanup. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, fields
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.sources import files
from leadmill.sources.schemas import parse_schema, require_exact_schema, typed_null

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """A dataset snapshot: its data files, schema, partition column and a writer-defined tag."""

    number: int = 0
    files: Sequence[str] = ()
    tag: str | None = None
    schema: str | None = None
    partition_by: str | None = None


class Dataset:
    """A table at `location`. Writes must match the column names, order and types of `schema`.

    If `partition_by` is set, data is partitioned by that column into `part=<value>` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = parse_schema(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._last_seen: Commit | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Dataset:
        """Open the dataset at `location` using the schema of its latest commit."""
        head = _read_latest_commit(spark, location)
        if not head.number:
            raise FileNotFoundError(f"{location} holds no completed output")
        return cls(spark, location, head.schema, head.partition_by)

    def head(self) -> Commit:
        """Return the latest commit; its number is 0 if nothing has been committed.

        Only the first call lists the commit log, so micro-batches don't slow down as it grows.
        """
        head = self._last_seen or _read_latest_commit(self.spark, self.location)
        while files.exists(
            self.spark, next_commit_path := self._commit_file(head.number + 1)
        ):
            head = _read_commit(self.spark, next_commit_path)
        self._last_seen = head
        return head

    def exists(self) -> bool:
        """Return whether the dataset has any commit, even one with no rows."""
        return self.head().number > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only `partitions`. Later commits don't affect it."""
        paths = self.head().files
        if partitions is not None:
            paths = [path for path in paths if _is_in_partitions(path, partitions)]
        return self._read(paths)

    def rewritten_since(self, commit_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed and of the files added since the given commit.

        Raises `FileNotFoundError` if any of the removed files has expired.
        """
        previous_files = set(
            _read_commit(self.spark, self._commit_file(commit_number)).files
        )
        current_files = self.head().files
        removed_files = sorted(previous_files.difference(current_files))
        if not all(
            files.exists(self.spark, f"{self.location}/{path}")
            for path in removed_files
        ):
            raise FileNotFoundError(
                f"{self.location} no longer has all files of commit {commit_number}"
            )
        return self._read(removed_files), self._read(
            [path for path in current_files if path not in previous_files]
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the entire dataset with `df`."""
        self._commit(self.head(), [], df, tag)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str | int], tag: str | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        head = self.head()
        self._commit(
            head,
            [path for path in head.files if not _is_in_partitions(path, partitions)],
            df,
            tag,
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` without rewriting existing files."""
        head = self.head()
        self._commit(head, head.files, df, tag)

    def revise(
        self, select_affected: Transform, transform: Transform, tag: str | None = None
    ) -> None:
        """Apply a copy-on-write update to the files containing rows matched by `select_affected`.

        `transform` receives all rows of those files and returns their replacements.
        """
        head = self.head()
        affected_files = set()
        if head.files:
            snapshot_df = self._read(head.files).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            uris = select_affected(snapshot_df).select("_file").distinct().collect()
            affected_files = {_to_relative_path(uri) for (uri,) in uris}
        retained_files = [path for path in head.files if path not in affected_files]
        self._commit(
            head, retained_files, transform(self._read(sorted(affected_files))), tag
        )

    def compact(self, order_by: Sequence[str]) -> None:
        """Compact the small files left by batches, range-partitioning and sorting by `order_by`."""
        head = self.head()
        df = self._read(head.files).repartitionByRange(*order_by)
        self._commit(head, [], df.sortWithinPartitions(*order_by), head.tag)

    def superseded_files(self) -> list[str]:
        """List unreferenced data files left by earlier commits and failed writes."""
        head = self.head()
        uris = (
            self._reader().load(f"{self.location}/data").inputFiles()
            if head.number
            else []
        )
        unreferenced = set(map(_to_relative_path, uris)) - set(head.files)
        return sorted(
            path for path in unreferenced if path < f"data/{head.number + 1:08d}"
        )

    def _commit(
        self,
        base: Commit,
        retained_files: Sequence[str],
        df: DataFrame,
        tag: str | None = None,
    ) -> None:
        require_exact_schema(df, self.schema, self.location)
        commit_number = base.number + 1
        data_dir = f"data/{commit_number:08d}-{uuid4().hex[:8]}"
        writer = df.write
        if self.partition_by:
            writer = df.withColumn("part", F.col(self.partition_by)).write.partitionBy(
                "part"
            )
        writer.parquet(f"{self.location}/{data_dir}")
        uris = self._reader().load(f"{self.location}/{data_dir}").inputFiles()
        added_files = sorted(map(_to_relative_path, uris))
        commit = Commit(
            commit_number,
            [*retained_files, *added_files],
            tag,
            self.schema.toDDL(),
            self.partition_by,
        )
        files.create_json(self.spark, self._commit_file(commit_number), asdict(commit))

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.location}/commits/{commit_number:08d}.json"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return _create_empty_df(self.spark, self.schema)
        return self._reader().load([f"{self.location}/{path}" for path in paths])

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("parquet").schema(self.schema)
        return reader.options(recursiveFileLookup=True)


def _read_latest_commit(spark: SparkSession, location: str) -> Commit:
    """Read the latest commit at `location`, or return an empty commit numbered 0 if none exists."""
    path = files.last_match(spark, f"{location}/commits/*.json")
    return _read_commit(spark, path) if path else Commit()


def _read_commit(spark: SparkSession, path: str) -> Commit:
    content = files.read_json(spark, path)
    return Commit(*(content[field.name] for field in fields(Commit)))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.range(1).selectExpr(*map(typed_null, schema)).limit(0)


def _to_relative_path(uri: str) -> str:
    return "data/" + unquote(uri.rpartition("/data/")[2])


def _is_in_partitions(path: str, partitions: Collection[str | int]) -> bool:
    return any(f"/part={value}/" in path for value in partitions)
