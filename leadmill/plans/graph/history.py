"""SCD Type 2 history of each lead's status, sale date and application date across exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import merge
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.leads.cleansing import LEAD_EXPORT, LEAD_EXPORT_SCHEMA
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

HISTORY_SCHEMA = """
    dealid bigint, valid_from date, valid_to date, status string, salesdate date, date_asap date"""
VERSION_COLUMNS = ("dealid", "status", "salesdate", "date_asap")


def update_lead_history(
    graph: StoredGraph, leads: DataFrame, exported_on: date
) -> DataFrame:
    """Merge a lead export into the graph's history and return the full history.

    A new or changed lead gets a version valid from `exported_on`, which closes its previous one.
    Reloading the latest export is a no-op, and an older export is rejected.
    """
    history = graph.table("lead_history", HISTORY_SCHEMA)
    export_tag = exported_on.isoformat()
    latest_tag = history.head().tag or ""
    if export_tag < latest_tag:
        raise ValueError(f"The history already has the later export of {latest_tag}")
    if export_tag == latest_tag:
        return history.read()
    merge.require_unique_keys(leads, "dealid")
    leads = graph.without_erased(leads)
    graph.note_changes(leads)
    is_current = F.col("valid_to").isNull()
    changed = merge.unseen(
        history.read().where(is_current),
        leads.select(*VERSION_COLUMNS),
        VERSION_COLUMNS,
    )
    new_versions = materialize(changed.withColumn("valid_from", F.lit(exported_on)))
    end_dates = new_versions.select("dealid", F.col("valid_from").alias("ends"))

    def apply_changes(existing: DataFrame) -> DataFrame:
        return (
            existing.join(end_dates, "dealid", "left")
            .withColumn("valid_to", F.coalesce("valid_to", "ends"))
            .unionByName(new_versions, allowMissingColumns=True)
            .select(*existing.columns)
        )

    history.revise(
        lambda df: df.where(is_current).join(end_dates, "dealid"),
        apply_changes,
        export_tag,
    )
    return history.read()


def lead_history(
    spark: SparkSession, exports_dir: str, exported_on: date, graph_dir: str
) -> DataFrame:
    """Merge the lead export in `exports_dir`, dated `exported_on`, into a graph's lead history.

    A version is valid from valid_from (inclusive) to valid_to (exclusive, null for the current
    version). Reports on the graph then use the current versions; its contacts are not modified.
    """
    leads = Outputs(spark, exports_dir).read(LEAD_EXPORT, LEAD_EXPORT_SCHEMA)
    return update_lead_history(StoredGraph(spark, graph_dir), leads, exported_on)
