"""Per-lead join, union and ordering strategies for each physical data layout.

Both layouts produce the same results. A report uses the layout of the graph it reads, so it runs
unchanged on the dumps, the stored tables and the index.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.responses import (
    with_response_counts,
    with_response_counts_by_lead,
)
from leadmill.operators.skew import lookup_join
from leadmill.operators.timeline import Timeline
from leadmill.sources.files import materialize


class ShuffledLayout:
    """Layout for unbucketed, possibly skewed data: rows are shuffled and hot leads are split."""

    def reusable(self, df: DataFrame) -> DataFrame:
        """Return `df` in the form that is cheapest to reuse across joins."""
        return materialize(df)

    def attach(self, edges: DataFrame, lead_attributes: DataFrame) -> DataFrame:
        """Inner join `edges` to `lead_attributes`, which must have one row per lead."""
        return lookup_join(edges, lead_attributes, "dealid")

    def stack(self, *dfs: DataFrame) -> DataFrame:
        """Union DataFrames of lead rows by column name, filling missing columns with nulls."""
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def timeline(self, df: DataFrame, *order_by: str) -> Timeline:
        """Return a timeline of each lead's rows, sorted by `order_by`."""
        return Timeline.of(df, "dealid", *order_by)

    def with_responses(
        self, touches: DataFrame, calls: DataFrame, days: int
    ) -> DataFrame:
        """Add `responses`: the number of the lead's calls within `days` days after the touch."""
        return with_response_counts(touches, calls, days)


class BucketedLayout(ShuffledLayout):
    """Layout for data bucketed by lead with no hot leads, so no operation needs a shuffle.

    Intermediate results are not materialized, because Spark would lose their bucketing.
    """

    def reusable(self, df: DataFrame) -> DataFrame:
        return df

    def attach(self, edges: DataFrame, lead_attributes: DataFrame) -> DataFrame:
        return edges.join(lead_attributes.hint("shuffle_hash"), "dealid")

    def stack(self, *dfs: DataFrame) -> DataFrame:
        # Alias the key to drop its table qualifier; otherwise the union loses the bucketing.
        return super().stack(*(df.withColumn("dealid", F.col("dealid")) for df in dfs))

    def timeline(self, df: DataFrame, *order_by: str) -> Timeline:
        return Timeline("dealid", order_by, df)

    def with_responses(
        self, touches: DataFrame, calls: DataFrame, days: int
    ) -> DataFrame:
        return with_response_counts_by_lead(touches, calls, days)


SCATTERED = ShuffledLayout()
BUCKETED = BucketedLayout()
