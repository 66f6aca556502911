"""Export directories that downstream tools read directly, always holding one complete version.

Each new version is written to a staging directory, then swapped in with two renames:

    <parent>/<name>/part-...                       current version only
    <parent>/_versions/<name>/draft-5f1c09ab/      in progress, or left by a failed run
    <parent>/_versions/<name>/retired-0c44d2e1/    previous version, awaiting retention cleanup

Requires a file system with atomic directory renames, such as HDFS. Concurrent writers are not
supported.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources import files

# Sidecar file with the schema and format. CSV and Parquet readers skip underscore-prefixed files.
METADATA_FILE = "_export.json"


@dataclass(frozen=True)
class FileFormat:
    """A file format with the write and read options for a lossless round trip."""

    format: str
    write_options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def build_csv_format(
    header: bool = True, date_format: str = "yyyy-MM-dd"
) -> FileFormat:
    """Build a UTF-8 CSV format: doubled quotes, nulls as empty fields, empty strings as `""`."""
    options = {
        "header": header,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "dateFormat": date_format,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    read_options = {
        # Spark also reads `""` as null unless nullValue is a string that never occurs in the data.
        "nullValue": uuid4().hex,
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return FileFormat("csv", options, {**options, **read_options})


class Export:
    """A versioned export directory at `<parent>/<name>`."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.spark = spark
        self.location = f"{parent}/{name}"
        self._versions = f"{parent}/_versions/{name}"
        self._ready = f"{self._versions}/ready"

    def exists(self) -> bool:
        """Return whether a completed version exists."""
        return any(map(self._is_version, (self.location, self._ready)))

    def read(self, draft_dir: str | None = None) -> DataFrame:
        """Read `draft_dir` if given, otherwise the current version (valid only until replaced)."""
        path = draft_dir or (
            self.location if self._is_version(self.location) else self._ready
        )
        metadata = files.read_json(self.spark, f"{path}/{METADATA_FILE}")
        file_format = FileFormat(**metadata["layout"])
        reader = self.spark.read.format(file_format.format).schema(metadata["schema"])
        return reader.options(**file_format.read_options).load(path)

    def draft(self, df: DataFrame, file_format: FileFormat) -> str:
        """Write `df` to a staging directory hidden from readers and return its path."""
        self._finish_publishing()
        draft_dir = f"{self._versions}/draft-{uuid4().hex}"
        df.write.save(draft_dir, file_format.format, **file_format.write_options)
        metadata = {"schema": df.schema.toDDL(), "layout": asdict(file_format)}
        files.create_json(self.spark, f"{draft_dir}/{METADATA_FILE}", metadata)
        return draft_dir

    def publish(self, draft_dir: str) -> None:
        """Promote a draft to the current version.

        Raises `FileExistsError` if the target path exists and is not an export.
        """
        if files.exists(self.spark, self.location) and not self._is_version(
            self.location
        ):
            raise FileExistsError(f"{self.location} is in the way and isn't an export")
        files.move(self.spark, draft_dir, self._ready)
        self._finish_publishing()

    def _finish_publishing(self) -> None:
        """Swap in any ready version, including one left by a run that failed between renames."""
        if not files.exists(self.spark, self._ready):
            return
        try:
            if self._is_version(self.location):
                files.move(
                    self.spark, self.location, f"{self._versions}/retired-{uuid4().hex}"
                )
        finally:
            files.move(self.spark, self._ready, self.location)

    def _is_version(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/{METADATA_FILE}")
