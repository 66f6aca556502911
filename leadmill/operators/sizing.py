"""Inspect a DataFrame's query plan and size statistics. Nothing here triggers a Spark job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Session config keys and their defaults. A key with more rows than HOT_KEY_ROWS is split across
# tasks, and a plan that reads less than SMALL_INPUT_BYTES is not worth an extra pass.
HOT_KEY_ROWS = "spark.leadmill.hotKeyRows"
SMALL_INPUT_BYTES = "spark.leadmill.smallInputBytes"
DEFAULTS = {HOT_KEY_ROWS: 250_000, SMALL_INPUT_BYTES: 16 * 1024 * 1024}

NARROW_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return _get_int_conf(spark, HOT_KEY_ROWS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's sources. An unknown size counts as very large."""
    sources = _scala_seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    return sum(int(source.stats().sizeInBytes()) for source in sources)


def is_small_input(df: DataFrame, weight: int = 1) -> bool:
    """Return whether the total source size times `weight` is below the small-input threshold."""
    return weight * estimate_source_bytes(df) < _get_int_conf(
        df.sparkSession, SMALL_INPUT_BYTES
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_narrow_scan(df: DataFrame) -> bool:
    """Return whether the plan has only scans and narrow transformations: no join or shuffle."""

    def is_narrow(node: Any) -> bool:
        return node.nodeName() in NARROW_PLAN_NODES and all(
            map(is_narrow, _scala_seq_to_list(node.children()))
        )

    return is_narrow(df._jdf.queryExecution().optimizedPlan())


def is_full_table_scan(df: DataFrame) -> bool:
    """Return whether the plan is a plain file scan with no filter, projection or other operator."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def _scala_seq_to_list(scala_sequence: Any) -> list[Any]:
    return [scala_sequence.apply(index) for index in range(scala_sequence.size())]
