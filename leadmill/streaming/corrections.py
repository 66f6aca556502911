"""Keep streaming results correct when newer versions of records arrive.

Spark's state store holds each record's versions. An aggregation emits only its updated value, so
every version is tagged with its batch timestamp, which is stable across replays. The timestamps
distinguish the current batch's versions from earlier ones, and so identify what to retract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.sources.datasets import Dataset
from leadmill.streaming.runner import Landing


def track_versions(records: DataFrame, *keys: str) -> DataFrame:
    """Return an update stream of all `versions` per key and those seen in `earlier` batches.

    A version is a struct of the non-key columns. Rows are deduplicated before the shuffle, so a
    key's state grows only with its distinct (version, batch) pairs.
    """
    version = F.struct(*records.drop(*keys).columns).alias("version")
    now = F.current_timestamp()
    history = F.collect_set(F.struct(version, "batch_time")).alias("stamped")
    earlier = F.filter("stamped", lambda entry: entry["batch_time"] != now)
    return (
        records.withColumn("batch_time", now)
        .groupBy(*keys)
        .agg(history)
        .select(
            *keys,
            F.col("stamped.version").alias("versions"),
            earlier.version.alias("earlier"),
        )
    )


def stream_version_changes(records: DataFrame, key: str) -> DataFrame:
    """Stream changes to each record's latest version as `new` and `old` (null for inserts)."""
    reordered = records.select(
        key, "loaded_at", *records.drop(key, "loaded_at").columns
    )
    return (
        track_versions(reordered, key)
        .select(
            key,
            F.array_max("versions").alias("new"),
            F.array_max("earlier").alias("old"),
        )
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )


def maintain_totals(
    landing: Landing,
    changes: DataFrame,
    totals: Dataset,
    group_cols: Sequence[str],
    count_col: str,
) -> None:
    """Run a `stream_version_changes` stream and apply its deltas to an aggregate table.

    `count_col` holds the record count; every other measure sums the input column of the same name.
    Records with a null grouping key are excluded, and groups with no records left are removed. The
    table is tagged with the batch ID, so a replayed batch is not counted twice.
    """
    measures = [field for field in totals.schema if field.name not in group_cols]

    def to_deltas(batch_df: DataFrame, version_col: str, sign: int) -> DataFrame:
        records = (
            batch_df.select(f"{version_col}.*")
            .dropna(subset=list(group_cols))
            .withColumn(count_col, F.lit(1))
        )
        return records.select(
            *group_cols, *((sign * F.col(f.name)).alias(f.name) for f in measures)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals.head().tag == (tag := f"batch {batch_id}"):
            return
        entries = (
            totals.read()
            .union(to_deltas(batch_df, "new", 1))
            .union(to_deltas(batch_df, "old", -1))
        )
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        totals.replace(
            entries.groupBy(*group_cols).agg(*sums).where(F.col(count_col) > 0), tag
        )

    landing.run_updates(changes, process_batch, f"{totals.location}/checkpoint")
