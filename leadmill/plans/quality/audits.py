"""Audits of keys, labels, recipient files and graph nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.text import is_present
from leadmill.operators.skew import lookup_join, materialize_for_size_stats
from leadmill.plans.cases.events import history_segments
from leadmill.plans.graph.access import open_graph
from leadmill.plans.graph.tables import LIST_CHANNELS
from leadmill.sources.dumps import read_dump, read_recipients

EXPECTED_KEYS = {
    "deals": "dealid",
    "activity": "dispid",
    "email_sends": "send_id",
    "vendor_addresses": "dealid",
}

# Stages that the reports recognize without an alias.
BUILT_IN_STAGES = (terms.SALE_DATE, terms.DOC_DATE, terms.TODAY, terms.HOLD)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return key_value, row_count and versions (distinct rows) for each duplicate non-null key.

    Keys are counted first, so only rows with duplicate keys are shuffled in full.
    """
    duplicate_keys = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    return (
        lookup_join(df, materialize_for_size_stats(duplicate_keys), key, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
    )


def audit_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the duplicate keys in each dump; versions = 1 means the rows are exact duplicates."""
    findings = (
        find_duplicate_keys(read_dump(spark, input_dir, name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in EXPECTED_KEYS.items()
    )
    return reduce(DataFrame.unionByName, findings)


def audit_missing_attribute(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    attribute: str = "email",
) -> DataFrame:
    """List graph nodes with a null `attribute`, and all nodes of types that lack the column."""
    graph = open_graph(spark, input_dir, graph_dir)
    node_types = {
        "contact": (
            graph.contacts(with_origin=attribute in ("brand", "source")),
            "dealid",
        ),
        "dispo": (graph.outcome_types(), "outcome"),
        "marketing": (graph.campaigns(), "campaign_id"),
    }
    findings = (
        (
            nodes.where(nodes[attribute].isNull())
            if attribute in nodes.columns
            else nodes
        ).select(
            F.lit(label).alias("node_label"),
            F.col(key).cast("string").alias("node_key"),
        )
        for label, (nodes, key) in node_types.items()
    )
    return reduce(DataFrame.unionByName, findings)


def unmapped_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each case label and lead source that has no matching alias."""
    stage_kind = F.lit("stage").alias("kind")
    brand_kind = F.lit("brand").alias("kind")
    segments = read_dump(spark, input_dir, "property_cases").select(
        F.explode(history_segments()).alias("segment")
    )
    raw_labels = (
        read_dump(spark, input_dir, "case_log")
        .select(stage_kind, F.col("dispo").alias("raw_text"))
        .union(segments.select(stage_kind, F.substring_index("segment", ",", 1)))
        .where(~F.col("raw_text").isin(*BUILT_IN_STAGES))
        .union(read_dump(spark, input_dir, "deals").select(brand_kind, "lead_source"))
    )
    known_labels = read_dump(spark, input_dir, "label_aliases").select(
        "kind", F.explode(F.array("raw_text", "mapped_to")).alias("raw_text")
    )
    return (
        raw_labels.where(is_present("raw_text"))
        .groupBy("kind", "raw_text")
        .agg(F.count("*").alias("occurrences"))
        .join(known_labels, ["kind", "raw_text"], "left_anti")
    )


def recipient_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count valid and invalid lines per recipient file, and flag missing or unlisted files.

    A record with the wrong number of fields has no reliable lead ID, so it counts as blank.
    """
    manifest_counts = (
        read_dump(spark, input_dir, "campaigns")
        .where(F.col("channel").isin(*LIST_CHANNELS) & F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(F.count("*").alias("manifest_rows"))
    )
    leads = read_dump(spark, input_dir, "deals").select(
        "dealid", F.lit(True).alias("known")
    )
    num_lines = F.col("count")
    is_blank = F.col("dealid").isNull()
    file_stats = (
        read_recipients(spark, input_dir, strict=False)
        .groupBy("filename", "dealid")
        .count()
        .join(leads, "dealid", "left")
        .groupBy("filename")
        .agg(
            F.sum(num_lines).alias("line_count"),
            F.sum(F.when(is_blank, num_lines)).alias("blank_lines"),
            F.sum(F.when(~is_blank & F.col("known").isNull(), num_lines)).alias(
                "unknown_lines"
            ),
            F.count("known").alias("recipients"),
        )
    )
    file_state = (
        F.when(F.col("line_count") == 0, "missing")
        .when(F.col("manifest_rows") == 0, "unlisted")
        .otherwise("ok")
    )
    report = manifest_counts.join(file_stats, "filename", "full").fillna(0)
    return report.select(
        "filename", file_state.alias("file_state"), *report.columns[1:]
    )
