"""Keyed merges into a stored `Dataset`. Each merge is a single commit and is idempotent.

The first key column must not be null. Rewritten files are range-partitioned on it, so if it is an
id that increases over time, old files stop changing and a batch reads and rewrites only recent
ones. Updates scattered across the whole table are located with Spark's runtime Bloom filter, which
drops unaffected stored rows during the scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.sizing import (
    fits_broadcast,
    is_small_input,
    estimate_source_bytes,
)
from leadmill.operators.skew import lookup_join, ensure_repeatable
from leadmill.sources.datasets import Dataset
from leadmill.sources.files import materialize

# A small batch with at most this many keys uses equality predicates; others use a range predicate.
FEW_KEYS = 100

# Prefilter a table by the batch's keys if it is at least this many times the size of the batch.
PREFILTER_RATIO = 4


class DuplicateKeyError(ValueError):
    """Raised when a batch contains a duplicate key."""


def require_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError`, with an example, if the batch contains a duplicate key."""
    duplicate = batch.groupBy(key).count().where(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def stored_matches(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch, which must have one row per key."""
    return _candidates(stored, batch, key).join(batch, list(key), "left_semi")


def insert_if_absent(
    table: Dataset,
    batch: DataFrame,
    key: Sequence[str],
    partitions: Collection[str] | None = None,
) -> None:
    """Append the rows whose key isn't stored yet, using null-safe equality.

    The batch must have one row per key. Only the table's key columns are read. If the batch is
    known to belong to certain `partitions`, pass them to limit the scan.
    """
    table.append(unseen(table.read(partitions), batch, key))


def upsert_latest(table: Dataset, batch: DataFrame, key: Sequence[str]) -> None:
    """Upsert the batch, keeping the row with the latest loaded_at for each key.

    The batch must have one row per key and no nulls in key columns. Rows that are no newer than
    the stored ones trigger no rewrite, so reloading a full dump is cheap.
    """
    if not table.exists():
        table.append(batch.repartitionByRange(*key))
        return
    changes = materialize(unseen(table.read(), batch, key, version="loaded_at"))
    table.revise(
        lambda stored: stored_matches(stored, changes, key),
        lambda stored: _upsert_rows(stored, changes, key),
    )


def update_latest(table: Dataset, batch: DataFrame, key: Sequence[str]) -> None:
    """Like `upsert_latest`, but rows whose key isn't stored are ignored."""
    changes = materialize(unseen(table.read(), batch, key, version="loaded_at"))

    def apply_updates(stored: DataFrame) -> DataFrame:
        matched = changes.join(
            _candidates(stored, changes, key), list(key), "left_semi"
        )
        return _upsert_rows(stored, matched, key)

    table.revise(lambda stored: stored_matches(stored, changes, key), apply_updates)


def replace_groups(
    table: Dataset, group_keys: DataFrame, new_rows: DataFrame, tag: str | None = None
) -> None:
    """Replace the stored rows matching `group_keys` with `new_rows`.

    The keys must be distinct and have few rows each.
    """
    key = group_keys.columns

    def replace_rows(stored: DataFrame) -> DataFrame:
        return new_rows.unionByName(
            stored.join(group_keys, key, "left_anti")
        ).repartitionByRange(*key)

    table.revise(
        lambda stored: stored_matches(stored, group_keys, key), replace_rows, tag
    )


def delete_groups(table: Dataset, group_keys: DataFrame) -> None:
    """Delete the stored rows matching `group_keys`.

    The keys must be distinct and may have any number of rows each.
    """

    def join_keys(stored: DataFrame, how: str) -> DataFrame:
        return lookup_join(stored, group_keys, group_keys.columns, how).select(
            *stored.columns
        )

    table.revise(
        lambda stored: join_keys(stored, "left_semi"),
        lambda stored: join_keys(stored, "left_anti"),
    )


def unseen(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: str | None = None
) -> DataFrame:
    """Return the batch rows whose key is new, or is stored only with a lower or null `version`."""
    if not is_small_input(stored):
        batch = ensure_repeatable(batch)
    stored = _candidates(stored, batch, key).toDF(
        *(f"_stored_{name}" for name in stored.columns)
    )
    join_conditions = [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key]
    if version:
        join_conditions.append(F.col(version) <= F.col(f"_stored_{version}"))
    return batch.join(stored, join_conditions, "left_anti")


def _candidates(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Cheaply prefilter `stored` to a superset of the rows whose key is in the batch."""
    if is_small_input(stored):
        return stored
    # Literal predicates are pushed down, letting Parquet skip whole pages and row groups.
    leading_key = F.col(key[0])
    if is_small_input(batch):
        key_values = batch.select(leading_key).distinct().take(FEW_KEYS + 1)
        if len(key_values) <= FEW_KEYS:
            return stored.where(
                reduce(
                    or_, (leading_key == value for (value,) in key_values), F.lit(False)
                )
            )
    batch = ensure_repeatable(batch)
    in_range = leading_key.between(
        *batch.agg(F.min(leading_key), F.max(leading_key)).first()
    )
    if estimate_source_bytes(stored) < PREFILTER_RATIO * estimate_source_bytes(batch):
        return stored.where(in_range)
    # Spark builds a Bloom filter for each join key when the other side is a filtered scan.
    # Joining on a single hash produces one filter and lets nulls match.
    key_hash = F.xxhash64(*key)
    batch_hashes = batch.where(in_range).select(key_hash.alias("_wanted"))
    return stored.where(in_range).join(
        batch_hashes, key_hash == F.col("_wanted"), "left_semi"
    )


def _upsert_rows(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `stored`, without shuffling `stored` if their keys can be broadcast."""
    update_keys = updates.select(*key)
    if fits_broadcast(update_keys):
        unchanged = stored.join(
            F.broadcast(update_keys), list(key), "left_anti"
        ).select(*stored.columns)
        return unchanged.unionByName(
            updates.repartitionByRange(*key).sortWithinPartitions(*key)
        )
    recency_rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc_nulls_last("loaded_at"))
    )
    versions = stored.unionByName(updates).repartitionByRange(*key)
    return (
        versions.withColumn("_age", recency_rank).where(F.col("_age") == 1).drop("_age")
    )
