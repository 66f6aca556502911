"""Skew-aware equi-joins that spread hot keys over many tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
excludes the common case of joining to an aggregate. These joins first estimate the row count per
key and salt only the hot keys. The estimate affects only the plan: every row takes part in the
join, and the result is the same regardless of which keys are classified as hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators import sizing
from leadmill.sources.files import materialize

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 1/10,000
# of the work and is joined unsalted, with the same result.
MAX_HOT_KEYS = 10_000

# Expected sample size for a key at the hot-key threshold, giving an estimation error of 2%.
SAMPLE_ROWS_PER_HOT_KEY = 2500


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table that has one or a few rows per key.

    `how` is inner, left, left_semi or left_anti. The lookup is broadcast if its size is under the
    session's threshold; otherwise hot keys, including null, are salted.
    """
    key = _as_key_list(key)
    if sizing.is_small_input(df):
        return df.join(lookup, key, how)
    if sizing.is_small_input(lookup) and not sizing.fits_broadcast(lookup):
        # The planner estimates a join's size as the product of its sides, so materialize the
        # lookup to expose its actual size.
        lookup = ensure_repeatable(lookup)
    if sizing.fits_broadcast(lookup):
        return df.join(lookup, key, how)
    df = ensure_repeatable(df)
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df.join(lookup, key, how)
    return _salted_join(
        df, lookup, key, how, hot_keys.withColumn("_split_left", F.lit(True))
    )


def skew_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames whose join key may be skewed on either or both sides.

    For each key with many input or output rows, the larger side is salted and the smaller side
    is replicated.
    """
    key = _as_key_list(key)
    if sizing.is_small_input(left) and sizing.is_small_input(right):
        # Even small inputs can produce many pairs, so spread the join beyond the scan task.
        spark = left.sparkSession
        num_partitions = min(
            spark.sparkContext.defaultParallelism, sizing.get_shuffle_partitions(spark)
        )
        return left.repartition(num_partitions).join(right, key)
    left = ensure_repeatable(left)
    right = ensure_repeatable(right)
    fraction = _sample_fraction(left)
    # Add one to each count, since a side can have rows that the sample missed.
    left_count, right_count = (
        (F.count_if(F.col("_left") == is_left) + 1) / fraction
        for is_left in (True, False)
    )
    hot_keys = _collect_top_keys(
        _sample_keys(left, key, fraction)
        .withColumn("_left", F.lit(True))
        .union(_sample_keys(right, key, fraction).withColumn("_left", F.lit(False)))
        .dropna()
        .groupBy(*key)
        .agg(
            (left_count * right_count).alias("_rows"),
            (left_count >= right_count).alias("_split_left"),
        )
    )
    return (
        left.join(right, key)
        if hot_keys is None
        else _salted_join(left, right, key, "inner", hot_keys)
    )


def ensure_repeatable(df: DataFrame) -> DataFrame:
    """Materialize `df` if needed so it is cheap to re-read and keeps its order on task retries."""
    return df if sizing.is_narrow_scan(df) else materialize(df)


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a result derived from large sources so that the planner sees its actual size."""
    return df if sizing.is_small_input(df) else materialize(df)


def find_hot_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    Triggers a job. The result has at most `MAX_HOT_KEYS` rows, with an estimated count in `_rows`.
    """
    key = _as_key_list(key)
    fraction = _sample_fraction(df)
    grouped_sample = _sample_keys(df, key, fraction).groupBy(*key)
    return _collect_top_keys(
        grouped_sample.agg((F.count("*") / fraction).alias("_rows"))
    )


def _sample_fraction(df: DataFrame) -> float:
    return min(
        SAMPLE_ROWS_PER_HOT_KEY / sizing.get_hot_key_threshold(df.sparkSession), 1.0
    )


def _sample_keys(df: DataFrame, key: list[str], fraction: float) -> DataFrame:
    return df.sample(fraction=fraction, seed=0).select(*key)


def _collect_top_keys(counts: DataFrame) -> DataFrame | None:
    spark = counts.sparkSession
    is_hot = F.col("_rows") > sizing.get_hot_key_threshold(spark)
    hot_keys = (
        counts.where(is_hot).orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS).toArrow()
    )
    return spark.createDataFrame(hot_keys, counts.schema) if hot_keys.num_rows else None


def _salted_join(
    left: DataFrame, right: DataFrame, key: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    spark = left.sparkSession
    # Use several salts per task's worth of rows, since salts can hash to the same partition.
    target_salts = F.ceil(F.col("_rows") * 8 / sizing.get_hot_key_threshold(spark))
    num_salts = F.least(
        target_salts, F.lit(8 * sizing.get_shuffle_partitions(spark))
    ).cast("int")
    hot_keys = hot_keys.select(*key, "_split_left", num_salts.alias("_ways"))
    return (
        _with_salt(left, hot_keys, key, F.col("_split_left"))
        .join(
            _with_salt(right, hot_keys, key, ~F.col("_split_left")),
            [*key, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key: list[str], is_split: Column
) -> DataFrame:
    """Add `_salt`: hot-key rows get one salt if `is_split`, or are replicated for every salt."""
    key_aliases = {name: f"_hot_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    # Salting by row position also spreads exact duplicates. After `ensure_repeatable`, the position
    # is stable across task retries.
    row_salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.col("_ways"))
    salts = (
        F.when(F.col("_ways").isNull(), F.array(F.lit(0)))
        .when(is_split, F.array(row_salt))
        .otherwise(F.sequence(F.lit(0), F.col("_ways") - 1))
    )
    return (
        df.join(
            F.broadcast(hot_keys.withColumnsRenamed(key_aliases)),
            join_conditions,
            "left",
        )
        .withColumn("_salts", salts)
        .select(*df.columns, F.explode("_salts").alias("_salt"))
    )


def _as_key_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
