"""Skew-aware window functions over each entity's ordered rows."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadmill.operators.sizing import is_small_input, get_shuffle_partitions
from leadmill.operators.skew import find_hot_keys, ensure_repeatable
from leadmill.sources.files import materialize


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by entity, such as a lead or case, and ordered within each entity.

    A standard window processes all rows of an entity in one task, which is how `ordinary` rows are
    handled. Rows of hot keys are instead split into consecutive chunks, held in `pieces`. Each chunk
    gets its own window, and one summary row per chunk carries sums and last values across chunks.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, *order: str) -> Timeline:
        """Build a timeline partitioned by `key` and sorted by `order`. Keys must not be null."""
        if is_small_input(df):
            return cls(key, order, df)
        df = ensure_repeatable(df)
        hot_keys = find_hot_keys(df, key)
        if hot_keys is None:
            return cls(key, order, df)
        # Use several chunks per partition, since chunks can hash to the same partition.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        chunk_size = math.ceil(
            hot_keys.agg(F.sum("_rows")).first()[0] / (8 * num_partitions)
        )
        # A unique row id lets exact duplicates be split across chunks. Range boundaries can change
        # on recomputation, so the chunks are materialized before anything depends on them.
        pieces = materialize(
            df.join(F.broadcast(hot_keys), key, "left_semi")
            .withColumn("_serial", F.monotonically_increasing_id())
            .repartitionByRange(num_partitions, key, *order, "_serial")
            .sortWithinPartitions(key, *order)
            .withColumn(
                "_piece", F.expr(f"monotonically_increasing_id() div {chunk_size}")
            )
            .drop("_serial")
        )
        ordinary = df.join(F.broadcast(hot_keys), key, "left_anti").select(*df.columns)
        return cls(key, order, ordinary, pieces)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.pieces is None:
            return self.ordinary
        return self.ordinary.unionByName(self.pieces.drop("_piece"))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by `condition`; later operations see only the matching rows."""
        return self._apply(lambda df, _: df.where(condition))

    def with_position(self, name: str) -> Timeline:
        """Add a 1-based row number within each entity. Tied rows get consecutive numbers."""
        return self.with_running_sum(name, F.lit(1))

    def with_running_sum(self, name: str, value: Column) -> Timeline:
        """Sum a non-null `value` over each entity's rows up to and including the current one."""
        return self.with_running(name, value, F.sum, operator.add)

    def with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        end: int = Window.currentRow,
    ) -> Timeline:
        """Aggregate `value` over each entity's rows up to and including the current one.

        `aggregate` must also be able to merge its own partial results, and `combine` merges two of
        them. Pass `end=-1` to exclude the current row.
        """

        def add_running_aggregate(df: DataFrame, window: WindowSpec) -> DataFrame:
            running_frame = window.rowsBetween(Window.unboundedPreceding, end)
            return df.withColumn(name, aggregate(value).over(running_frame))

        preceding_agg = aggregate(aggregate(value)).over(self._other_pieces(-1))
        combined = F.coalesce(combine(F.col(name), F.col("_carried")), name, "_carried")
        return self._apply(add_running_aggregate)._carry(
            self, name, preceding_agg, combined
        )

    def with_total(self, name: str, value: Column) -> Timeline:
        """Sum `value` over all of each entity's rows."""

        def add_total(df: DataFrame, window: WindowSpec) -> DataFrame:
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return df.withColumn(name, F.sum(value).over(full_frame))

        total = F.sum(F.sum(value)).over(self._other_pieces(Window.unboundedFollowing))
        return self._apply(add_total)._carry(self, name, total, F.col("_carried"))

    def with_previous(self, name: str, column: str) -> Timeline:
        """Add the value of `column` from the entity's previous row, or null for its first row."""
        # Wrap the value in a struct to distinguish a null previous value from no previous row.
        wrapped = F.struct(F.col(column).alias("value"))
        prev_chunk_last = F.lag(F.max_by(wrapped, F.struct(*self.order))).over(
            self._piece_order()
        )
        return (
            self._apply(
                lambda df, window: df.withColumn(name, F.lag(wrapped).over(window))
            )
            ._carry(self, name, prev_chunk_last, F.coalesce(name, "_carried"))
            ._apply(lambda df, _: df.withColumn(name, F.col(name)["value"]))
        )

    def _apply(
        self, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> Timeline:
        ordinary = transform(
            self.ordinary, Window.partitionBy(self.key).orderBy(*self.order)
        )
        if self.pieces is None:
            return replace(self, ordinary=ordinary)
        pieces = transform(
            self.pieces, Window.partitionBy(self.key, "_piece").orderBy(*self.order)
        )
        return replace(self, ordinary=ordinary, pieces=pieces)

    def _carry(
        self, source: Timeline, name: str, carry_expr: Column, result_expr: Column
    ) -> Timeline:
        if self.pieces is None:
            return self
        chunk_key = [self.key, "_piece"]
        # Safe to broadcast: chunks are consecutive ranges, so there are about nine per partition
        # plus one per hot key.
        summary = F.broadcast(
            source.pieces.groupBy(*chunk_key).agg(carry_expr.alias("_carried"))
        )
        pieces = (
            self.pieces.join(summary, chunk_key)
            .withColumn(name, result_expr)
            .drop("_carried")
        )
        return replace(self, pieces=pieces)

    def _piece_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("_piece")

    def _other_pieces(self, end: int) -> WindowSpec:
        return self._piece_order().rowsBetween(Window.unboundedPreceding, end)
