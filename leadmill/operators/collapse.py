"""Order-preserving aggregations that collapse each group into one row.

Both operations aggregate in two stages: within bounded blocks of consecutive rows, then across the
blocks. This spreads the sort of a large group over many tasks, and the final stage only combines
pre-aggregated strings or arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16


def id_block(id_col: str) -> Column:
    """Return a block number that is monotonic in the id and covers at most 2**BLOCK_BITS ids."""
    return F.shiftright(id_col, BLOCK_BITS)


def merge_duplicates(
    df: DataFrame,
    key: str,
    id_col: str,
    first_cols: Sequence[str],
    concat_cols: Sequence[str],
) -> DataFrame:
    """Merge rows into one per key, keeping the lowest value of the unique `id_col`.

    Each column in `first_cols` takes its first non-null value in id order. Each column in
    `concat_cols` concatenates its non-null values in that order, separated by ', '.
    """
    agg_exprs = [
        F.min(id_col).alias(id_col),
        *(first_non_null(name, id_col).alias(name) for name in first_cols),
        *(
            F.expr(f"listagg({name}, ', ') WITHIN GROUP (ORDER BY {id_col})").alias(
                name
            )
            for name in concat_cols
        ),
    ]
    return (
        df.groupBy(key, id_block(id_col)).agg(*agg_exprs).groupBy(key).agg(*agg_exprs)
    )


def first_non_null(value_col: str, order_col: str) -> Column:
    """Return an aggregate for the first non-null value of `value_col`, ordered by `order_col`."""
    return F.min_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col)))


def collect_sorted_list(
    df: DataFrame,
    key: str,
    value_col: str,
    block: Column,
    order: Column,
    output_col: str,
) -> DataFrame:
    """Collect each key's values into the array `output_col`, sorted by `block`, `order`, value."""

    def collect_sorted(position: Column, item_col: str) -> Column:
        entries = F.collect_list(
            F.struct(position.alias("position"), F.col(item_col).alias("item"))
        )
        return F.sort_array(entries)["item"]

    blocks = df.groupBy(key, block.alias("_block")).agg(
        collect_sorted(order, value_col).alias(output_col)
    )
    return blocks.groupBy(key).agg(
        F.flatten(collect_sorted(F.col("_block"), output_col)).alias(output_col)
    )
