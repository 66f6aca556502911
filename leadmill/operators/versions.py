"""Deduplicate records that nightly loads delivered in multiple versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, *key: str, by: str = "loaded_at") -> DataFrame:
    """Return the row with the highest `by` value for each key, preserving any nulls in that row.

    Tied rows must be exact duplicates. Spark reduces a hot key to one row per task before the
    shuffle.
    """
    return _first_row_per_key(rows, key, by, F.desc_nulls_last(by))


def earliest_per_key(rows: DataFrame, *key: str, by: str = "loaded_at") -> DataFrame:
    """Like `latest_per_key`, but return the row with the lowest `by` value."""
    return _first_row_per_key(rows, key, by, F.asc_nulls_last(by))


def split_into_load_batches(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows by loaded_at into similarly sized batches of complete loads, oldest first."""
    if num_batches < 1:
        raise ValueError("A load needs at least one batch")
    if num_batches == 1:
        return [rows]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx("loaded_at", fractions, 100).cast("array<string>")
    batches = []
    for cutoff in rows.select(quantiles).first()[0] or []:
        in_batch = F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")
        batches.append(rows.where(in_batch))
        rows = rows.where(~in_batch)
    return [*batches, rows]


def _first_row_per_key(
    rows: DataFrame, key: Sequence[str], by: str, order: Column
) -> DataFrame:
    """Return each key's first row in `order`.

    If `by` is null in all of a key's rows, its non-key columns are set to null.
    """
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(order))
    masked_cols = {
        name: F.when(F.col(by).isNotNull(), F.col(name))
        for name in rows.columns
        if name not in key
    }
    return (
        rows.withColumn("_place", row_num)
        .where("_place = 1")
        .drop("_place")
        .withColumns(masked_cols)
    )
