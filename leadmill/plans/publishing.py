"""Publish the lead export and send lists, and report added and removed entries."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.plans.audiences import messaging, postal
from leadmill.plans.calls.log import last_agent
from leadmill.plans.leads.cleansing import lead_mart
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.session import run_concurrently
from leadmill.sources.datasets import Dataset
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

# The key column that identifies an entry in each export.
ENTRY_KEYS = {
    "lead_mart": "dealid",
    "email_audience": "email",
    "sms_audience": "home_phone",
    "vendor_mail_list": "dealid",
    "crm_mail_list": "dealid",
}
ENTRY_SCHEMA = "export_name string, entry_key string, row_count bigint"


def publish_exports(
    spark: SparkSession, input_dir: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the lead export and the four send lists, and return their `diff_entries` result.

    Each export is written as CSV with a header to a folder named after it. Entries added or
    removed since the last successful run are exported as export_changes.
    """
    outputs = Outputs(spark, output_dir)
    last_agent(spark, input_dir, output_dir, rules)
    jobs = (
        lead_mart,
        partial(messaging.email_audience, exports_dir=output_dir),
        partial(messaging.sms_audience, exports_dir=output_dir),
        postal.postal_lists,
    )
    run_concurrently(
        spark,
        *(partial(job, spark, input_dir, output_dir, rules=rules) for job in jobs),
    )

    snapshot = Dataset(spark, outputs.path("published_entries"), ENTRY_SCHEMA)
    current_entries = read_published_entries(spark, output_dir)
    changes = diff_entries(snapshot.read(), current_entries)
    outputs.export("export_changes", changes.where(F.col("change_type") != "stayed"))
    snapshot.replace(current_entries)
    return changes


def read_published_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count per entry key in the currently published exports, in `ENTRY_SCHEMA`."""
    outputs = Outputs(spark, output_dir)
    entries_per_export = (
        outputs.read(name).select(
            F.lit(name).alias("export_name"), F.col(key).cast("string")
        )
        for name, key in ENTRY_KEYS.items()
    )
    entries = reduce(DataFrame.union, entries_per_export).toDF(
        "export_name", "entry_key"
    )
    return materialize(
        entries.groupBy(*entries.columns).agg(F.count("*").alias("row_count"))
    )


def diff_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two `read_published_entries` results; return row counts and change type per entry."""

    def sum_row_counts(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("row_count")).otherwise(0))

    change = F.when(sum_row_counts("old") == 0, "joined").when(
        sum_row_counts("new") == 0, "left"
    )
    return (
        old.withColumn("side", F.lit("old"))
        .union(new.withColumn("side", F.lit("new")))
        .groupBy("export_name", "entry_key")
        .agg(
            sum_row_counts("old").alias("old_rows"),
            sum_row_counts("new").alias("new_rows"),
            change.otherwise("stayed").alias("change_type"),
        )
    )
