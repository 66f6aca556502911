"""Map free-text labels to canonical names using a manually maintained alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join


def map_aliases(
    df: DataFrame, aliases: DataFrame, kind: str, label_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the canonical name for `label_col`, falling back to the label itself.

    Labels are matched exactly against the raw_text of aliases of the given `kind`. If several
    aliases match, the one with the lowest alias_id is used.
    """
    alias_lookup = (
        aliases.where(F.col("kind") == kind)
        .groupBy(F.col("raw_text").alias(label_col))
        .agg(F.min_by("mapped_to", "alias_id").alias(output_col))
    )
    return lookup_join(df, alias_lookup, label_col, "left").withColumn(
        output_col, F.coalesce(output_col, label_col)
    )
