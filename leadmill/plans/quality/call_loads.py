"""Data quality checks on the call dump: invalid rows and changes per nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.functions.parsing import compact_date
from leadmill.functions.text import is_present
from leadmill.operators.skew import lookup_join
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump
from leadmill.sources.outputs import Outputs

ACCEPTED, QUARANTINED = "accepted", "quarantine"


def add_rejection_reasons(activity: DataFrame, deals: DataFrame) -> DataFrame:
    """Add a `reasons` array listing every reason a load would skip the row or leave it undated."""
    has_lead = F.col("dealid").isNotNull()
    has_date = is_present("dispo_date")
    violations = {
        "no_lead": ~has_lead,
        "unknown_lead": has_lead & F.col("known").isNull(),
        "no_outcome": ~is_present("dispo"),
        "no_date": ~has_date,
        "bad_date": has_date & compact_date("dispo_date").isNull(),
    }
    reasons = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )
    leads = deals.select("dealid", F.lit(True).alias("known"))
    joined = lookup_join(activity, leads, "dealid", "left")
    return joined.select(*activity.columns, reasons.alias("reasons"))


def quarantine_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the call dump into accepted and quarantined rows; return the latter with reasons.

    Both partitions are written in one pass and replaced in one commit, so they stay consistent.
    """
    validated = add_rejection_reasons(
        read_dump(spark, input_dir, "activity"), read_dump(spark, input_dir, "deals")
    ).withColumn(
        "verdict", F.when(F.size("reasons") == 0, ACCEPTED).otherwise(QUARANTINED)
    )
    table_path = Outputs(spark, output_dir).path("checked_activity")
    table = Dataset(spark, table_path, validated.schema, partition_by="verdict")
    table.replace(validated)
    return table.read(partitions=[QUARANTINED]).select(
        "dispid", "dealid", "dispo", "dispo_date", "loaded_at", "reasons"
    )


def activity_load_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and the new, changed, unchanged and late-arriving calls in each load.

    A new call is late if it is dated more than one day before its load date.
    """
    fields = ("dealid", "userid", "dispo", "dispo_date")
    # Rows are deduplicated first, so the window holds at most one row per call and load.
    previous = F.lag(F.struct(*fields)).over(
        Window.partitionBy("dispid").orderBy("loaded_at")
    )
    is_new = F.col("earlier").isNull()
    is_unchanged = F.col("earlier") == F.struct(*fields)
    is_late = F.datediff(F.to_date("loaded_at"), compact_date("dispo_date")) > 1
    return (
        read_dump(spark, input_dir, "activity")
        .groupBy("dispid", "loaded_at", *fields)
        .count()
        .withColumn("earlier", previous)
        .groupBy("loaded_at")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if(is_new).alias("new_calls"),
            F.count_if(~is_unchanged).alias("changed_calls"),
            F.count_if(is_unchanged).alias("unchanged_calls"),
            F.count_if(is_new & is_late).alias("late_calls"),
        )
    )
