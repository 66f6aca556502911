"""A job's output directory: CSV exports, Parquet tables and run reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources import files
from leadmill.sources.datasets import Dataset
from leadmill.sources.exports import Export, FileFormat, build_csv_format
from leadmill.sources.schemas import parse_schema, require_exact_schema

log = logging.getLogger(__name__)

CSV = build_csv_format()
HEADERLESS_CSV = build_csv_format(header=False)
US_DATE_CSV = build_csv_format(date_format="MM/dd/yyyy")


class Outputs:
    """A directory with one `Export` or `Dataset` per output, each overwritten atomically.

    Defaults to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (location or files.scratch_folder(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.location}/{name}"

    def export(
        self,
        name: str,
        df: DataFrame,
        schema: str | None = None,
        layout: FileFormat = CSV,
    ) -> DataFrame:
        """Validate `df` against `schema` if given, then overwrite the export and read it back."""
        export = Export(self.spark, self.location, name)
        if schema:
            require_exact_schema(df, parse_schema(schema), export.location)
        export.publish(export.draft(df, layout))
        log.info("Wrote %s", export.location)
        return export.read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        table = Dataset(self.spark, self.path(name), df.schema)
        table.replace(df)
        log.info("Wrote %s", table.location)
        return table.read()

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an upstream job's export or table, validating it against `schema` if given."""
        export = Export(self.spark, self.location, name)
        df = (
            export if export.exists() else Dataset.open(self.spark, self.path(name))
        ).read()
        if schema:
            require_exact_schema(
                df, parse_schema(schema), f"The reader of {self.path(name)}"
            )
        return df

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a run's metrics and save them as the next numbered file in `_reports/<name>`."""
        log.info("%s: %s", name, metrics)
        files.append_record(self.spark, f"{self.location}/_reports/{name}", metrics)

    def last_report(self, name: str) -> dict[str, Any] | None:
        """Return the most recently reported metrics for an output, or None."""
        return files.read_latest_record(self.spark, f"{self.location}/_reports/{name}")
