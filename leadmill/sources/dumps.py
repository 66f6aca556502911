"""Readers for data dumps from the CRM and its campaign tools.

The input directory holds each dump as `<name>.parquet` or `<name>.csv`, either a single file or a
directory of part files. Columns are matched by name; extra columns are ignored and missing columns
raise an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructType

from leadmill.functions.parsing import whole_number
from leadmill.sources import files
from leadmill.sources.csv_records import (
    QUOTE_OPTIONS,
    CsvRecords,
    read_mixed_records,
    read_records,
)
from leadmill.sources.schemas import (
    DUMP_SCHEMAS,
    SchemaMismatchError,
    parse_schema,
    require_columns,
)


@dataclass(frozen=True)
class CsvDialect:
    """Format settings for a CSV dump. The defaults match the CRM.

    With `line_breaks`, quoted fields may span lines. Full dumps are read in parallel either way.
    """

    encoding: str = "ISO-8859-1"
    missing: Sequence[str] = ("NA", "N/A", "NULL", "nan")
    line_breaks: bool = True

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV reader options for small files. Mismatched headers fail the read."""
        return {
            "header": True,
            "enforceSchema": False,
            **QUOTE_OPTIONS,
            "encoding": self.encoding,
            "multiLine": self.line_breaks,
        }

    def typed(self, schema: StructType) -> list[Column]:
        """Cast string columns to the types in `schema`; missing and invalid values become null."""
        columns = []
        for field in schema:
            text = F.when(~F.col(field.name).isin("", *self.missing), F.col(field.name))
            is_long = field.dataType == LongType()
            value = whole_number(text) if is_long else text.try_cast(field.dataType)
            columns.append(value.alias(field.name))
        return columns


CRM_DIALECT = CsvDialect()


def read_dump(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the dump `name` with exactly its declared columns, failing on malformed records."""
    for location in (f"{input_dir}/{name}.parquet", f"{input_dir}/{name}.csv"):
        if files.exists(spark, location):
            return read_table(spark, location, DUMP_SCHEMAS[name])
    raise FileNotFoundError(f"{input_dir} has neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns in `schema` as CSV if `location` ends in `.csv`, otherwise as Parquet.

    Malformed CSV records raise an error.
    """
    if not location.endswith(".csv"):
        return read_parquet_dump(spark, location, parse_schema(schema))
    records = read_csv_dump(spark, location, parse_schema(schema))
    records.require_intact()
    return records.accepted


def read_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read a single feed from the combined inbound_records dump."""
    return read_dump(spark, input_dir, "inbound_records").where(F.col("feed") == feed)


def read_parquet_dump(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read Parquet with `schema`. Narrower integers are upcast to long; other types must match."""
    df = spark.read.parquet(location)
    require_columns(df.columns, schema, location)
    for field in schema:
        actual_type = df.schema[field.name].dataType
        if actual_type == field.dataType:
            continue
        if not (isinstance(actual_type, IntegralType) and field.dataType == LongType()):
            raise SchemaMismatchError(
                f"{location} holds {field.name} as {actual_type}, not {field.dataType}"
            )
        df = df.withColumn(field.name, F.col(field.name).cast(field.dataType))
    return df if df.columns == schema.names else df.select(*schema.names)


def read_csv_dump(
    spark: SparkSession,
    location: str,
    schema: StructType,
    dialect: CsvDialect = CRM_DIALECT,
) -> CsvRecords:
    """Read CSV with a header and cast it to `schema`. String values are not trimmed."""
    records = read_records(spark, location, dialect.encoding)
    require_columns(records.accepted.columns, schema, location)
    return CsvRecords(records.accepted.select(*dialect.typed(schema)), records.rejected)


def read_recipients(
    spark: SparkSession,
    input_dir: str,
    manifest: DataFrame | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read (filename, dealid) rows from the recipient files in `manifest`, or all by default.

    Reads `<input_dir>/recipients/` if it exists, otherwise the combined list_recipients dump.
    Headers may differ between files but must include dealid. Empty and missing files are skipped.
    A malformed record raises an error if `strict`, and otherwise yields a row with a null dealid.
    """
    filenames_df = (
        None if manifest is None else manifest.select("filename").dropna().distinct()
    )
    recipients_dir = f"{input_dir}/recipients"
    if not files.exists(spark, recipients_dir):
        recipients_df = read_dump(spark, input_dir, "list_recipients")
        return (
            recipients_df
            if filenames_df is None
            else recipients_df.join(filenames_df, "filename", "left_semi")
        )

    paths = [recipients_dir]
    if filenames_df is not None:
        # Collect to the driver, since Spark needs the file list to plan the scan.
        existing_names = files.list_names(spark, recipients_dir) & {
            name for (name,) in filenames_df.collect()
        }
        paths = [
            f"{recipients_dir}/{files.escape_glob(name)}"
            for name in sorted(existing_names)
        ]
    schema = parse_schema("dealid bigint")
    records = read_mixed_records(spark, paths, CRM_DIALECT.encoding, schema)
    raw_df = records.accepted
    if strict:
        records.require_intact()
    else:
        raw_df = raw_df.unionByName(
            records.rejected.select("file_name"), allowMissingColumns=True
        )
    return raw_df.select(
        F.col("file_name").alias("filename"), *CRM_DIALECT.typed(schema)
    )
