"""Ingest the six CRM CSV dumps, with their source headers and encodings, into job input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.functions.parsing import compact_date, whole_number
from leadmill.session import run_concurrently
from leadmill.sources import files
from leadmill.sources.csv_records import (
    ACCEPTED,
    TOO_FEW,
    TOO_MANY,
    CsvRecords,
    read_records,
)
from leadmill.sources.dumps import CRM_DIALECT, CsvDialect, read_csv_dump
from leadmill.sources.exports import PARQUET, Export
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import DUMP_SCHEMAS, SchemaMismatchError, parse_schema

# The two dumps that are unioned into case_log, mapped to their log_name values.
LOG_NAMES = {"admin_log": "admin", "stage_log": "stage"}


class InvalidDatesError(ValueError):
    """Raised when a dump ingested in strict mode contains an invalid date."""


@dataclass(frozen=True)
class CrmDump:
    """The location and CSV format of a dump.

    `headers` maps column names to CSV headers where the two differ. If `positions` lists the
    column names in file order, the headers are ignored.
    """

    location: str
    encoding: str = CRM_DIALECT.encoding
    headers: Mapping[str, str] = field(default_factory=dict)
    positions: Sequence[str] = ()

    def read(self, spark: SparkSession, schema: StructType) -> CsvRecords:
        """Read the dump with `schema`. Raises `SchemaMismatchError` if a column is missing."""
        records = read_records(spark, self.location, self.encoding)
        raw_df = records.accepted
        if self.positions:
            column_to_header = dict(zip(self.positions, raw_df.columns))
        else:
            column_to_header = {
                name: self.headers.get(name, name) for name in schema.names
            }
        if missing := [
            name
            for name in schema.names
            if column_to_header.get(name) not in raw_df.columns
        ]:
            raise SchemaMismatchError(
                f"{self.location} has no column for {', '.join(missing)}"
            )
        header_to_column = {column_to_header[name]: name for name in schema.names}
        column_names = (
            header_to_column.get(header, f"unused_{n}")
            for n, header in enumerate(raw_df.columns)
        )
        return replace(
            records,
            accepted=raw_df.toDF(*column_names).select(*CRM_DIALECT.typed(schema)),
        )


def default_crm_dumps(dump_dir: str) -> dict[str, CrmDump]:
    """Return the default configuration of each CRM dump, located at `<dump_dir>/<name>.csv`."""
    lead_headers = {
        "client_name": "ClientName",
        "email_address": "EmailAddress",
        "home_phone": "HomePhone",
        "secondary_phone": "SecondaryPhone",
        "street_address": "StreetAddress",
        "city": "City",
        "state": "State",
        "zip_code": "ZipCode",
        "lead_source": "LeadSource",
        "sub_source": "SubSource",
        "date_asap": "dateASAP",
        "lead_group": "Group",
        "resort_name": "NameofResort",
    }
    settings = {
        "deals": {"headers": lead_headers},
        "activity": {"headers": {"dispo_date": "date", "time_est": "timeEST"}},
        "agents": {},
        "property_cases": {"encoding": "UTF-8"},
        "admin_log": {"headers": {"log_date": "date"}},
        "stage_log": {
            "encoding": "UTF-8",
            "positions": ("entry_id", "propertyid", "log_date", "dispo", "userid"),
        },
    }
    return {
        name: CrmDump(f"{dump_dir}/{name}.csv", **options)
        for name, options in settings.items()
    }


def ingest_crm_dumps(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    layout_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert the CRM's CSV dumps into the input tables for all other jobs and profile each column.

    `layout_file` is a JSON file that overrides location, encoding, headers or positions by dump
    name. Records with too few or too many fields are quarantined in rejected_records. In `strict`
    mode, any such record or invalid date fails the job before a table is replaced.
    """
    dumps = default_crm_dumps(dump_dir)
    for name, overrides in (
        files.read_json(spark, layout_file) if layout_file else {}
    ).items():
        dumps[name] = replace(dumps[name], **overrides)
    return ingest(spark, dumps, output_dir, strict)


def ingest(
    spark: SparkSession,
    dumps: Mapping[str, CrmDump],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write dumps to `<table>.parquet`, keeping duplicates, and export their column profiles."""
    outputs = Outputs(spark, output_dir)
    dfs_by_table = {}
    dump_records = run_concurrently(
        spark, *(partial(_read, spark, name, dump) for name, dump in dumps.items())
    )
    for name, records in zip(dumps, dump_records):
        if strict:
            records.require_intact()
        dfs_by_table.setdefault(_table_name_for_dump(name), []).append(records.accepted)
    tables = {
        name: Export(spark, outputs.location, f"{name}.parquet")
        for name in dfs_by_table
    }
    writes = (
        partial(tables[n].draft, reduce(DataFrame.union, dfs_by_table[n]), PARQUET)
        for n in tables
    )
    drafts = dict(zip(tables, run_concurrently(spark, *writes)))

    def profile_dump(name: str) -> DataFrame:
        staged_df = tables[_table_name_for_dump(name)].read(
            drafts[_table_name_for_dump(name)]
        )
        if name in LOG_NAMES:
            staged_df = staged_df.where(F.col("log_name") == LOG_NAMES[name]).drop(
                "log_name"
            )
        return profile_columns(staged_df).select(F.lit(name).alias("dump_name"), "*")

    report = files.materialize(reduce(DataFrame.union, map(profile_dump, dumps)))
    if strict and (failure := report.where(F.col("bad_dates") > 0).first()):
        raise InvalidDatesError(
            f"{failure.dump_name} has {failure.bad_dates} bad dates in {failure.column_name}"
        )
    rejected, counts = _observe_verdict_counts(
        reduce(DataFrame.union, (r.rejected for r in dump_records))
    )
    outputs.export("rejected_records", rejected, layout=PARQUET)
    outputs.report("rejected_records", counts.get)
    for name, table in tables.items():
        table.publish(drafts[name])
    return outputs.export("ingestion_report", report)


def salvage_call_dump(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    encoding: str = CRM_DIALECT.encoding,
    strict: bool = False,
) -> DataFrame:
    """Load a call dump, even a single malformed file, and mark every record accepted or rejected.

    Records whose field count matches the header overwrite activity.parquet, which all jobs can
    read. The rest overwrite activity_rejected, with their raw text and source file; in `strict`
    mode they fail the job instead. Returns all stored records with their verdict. Rejected records
    have only their ID and verdict populated.
    """
    outputs = Outputs(spark, output_dir)
    schema = parse_schema(DUMP_SCHEMAS["activity"])
    records = read_csv_dump(spark, location, schema, CsvDialect(encoding))
    if strict:
        records.require_intact()
    rejected, rejected_metrics = _observe_verdict_counts(records.rejected)
    accepted = records.accepted.observe(
        accepted_metrics := Observation(), F.count("*").alias(ACCEPTED)
    )
    quarantine = Export(spark, outputs.location, "activity_rejected")
    table = Export(spark, outputs.location, "activity.parquet")
    drafts = run_concurrently(
        spark,
        partial(quarantine.draft, rejected, PARQUET),
        partial(table.draft, accepted, PARQUET),
    )
    for export, draft in zip((quarantine, table), drafts):
        export.publish(draft)
    counts = accepted_metrics.get | rejected_metrics.get
    outputs.report("salvage_call_dump", {"records": sum(counts.values()), **counts})
    quarantined = quarantine.read().select(
        whole_number("first_field").alias("dispid"), "verdict"
    )
    loaded = table.read().withColumn("verdict", F.lit(ACCEPTED))
    return quarantined.unionByName(loaded, allowMissingColumns=True)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows and nulls per column, plus characters for strings and invalid values for dates."""

    def build_column_stats(name: str, is_string: bool) -> Column:
        value = F.col(name)
        null_count = F.lit(None).cast("bigint")
        non_ascii = F.regexp_replace(value, r"\p{ASCII}+", "")
        text_by_metric = {"total_chars": value, "non_ascii_chars": non_ascii}
        bad_dates = F.count_if(value.isNotNull() & compact_date(value).isNull())
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_values"),
            *(
                (
                    F.zeroifnull(F.sum(F.length(text))) if is_string else null_count
                ).alias(metric)
                for metric, text in text_by_metric.items()
            ),
            (bad_dates if "date" in name else null_count).alias("bad_dates"),
        )

    column_stats = F.array(
        *(build_column_stats(name, dtype == "string") for name, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def _table_name_for_dump(dump_name: str) -> str:
    return "case_log" if dump_name in LOG_NAMES else dump_name


def _observe_verdict_counts(rejected: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows by verdict, available once the rows are written."""
    counts = [
        F.count_if(F.col("verdict") == name).alias(name) for name in (TOO_FEW, TOO_MANY)
    ]
    return rejected.observe(observation := Observation(), *counts), observation


def _read(spark: SparkSession, name: str, dump: CrmDump) -> CsvRecords:
    schema = parse_schema(DUMP_SCHEMAS[_table_name_for_dump(name)])
    records = dump.read(
        spark, StructType([column for column in schema if column.name != "log_name"])
    )
    return CsvRecords(
        records.accepted.withColumn("log_name", F.lit(LOG_NAMES.get(name))).select(
            *schema.names
        ),
        records.rejected.select(F.lit(name).alias("dump_name"), "*"),
    )
