"""Funnel metrics: count the rows remaining after each filter in a single pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadmill.sources.files import materialize

# Pairs of a step name and its aggregate expressions, keyed by output column name.
type Steps = Sequence[tuple[str, Mapping[str, Column]]]


def count_checks_passed(checks: Iterable[Column]) -> Column:
    """Count the checks a row passes before its first failure. Null counts as a failure."""
    failures = [
        F.when(~check.eqNullSafe(True), index) for index, check in enumerate(checks)
    ]
    return F.coalesce(*failures, F.lit(len(failures)))


def funnel_table(df: DataFrame, steps: Steps, first_step: int) -> DataFrame:
    """Return one row per step, even for empty input: step, step_name and the step's aggregates.

    Null aggregates are replaced with 0.
    """
    step_structs = [
        F.struct(
            F.lit(step_number).alias("step"),
            F.lit(name).alias("step_name"),
            *(F.zeroifnull(metric).alias(column) for column, metric in metrics.items()),
        )
        for step_number, (name, metrics) in enumerate(steps, first_step)
    ]
    return df.agg(F.array(*step_structs).alias("steps")).select(F.inline("steps"))


def materialize_with_metrics(
    df: DataFrame, steps: Steps, metric_name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df` and observe each step's `metric_name` aggregate during the write."""
    metrics = (
        F.zeroifnull(aggregates[metric_name]).alias(name) for name, aggregates in steps
    )
    return (
        materialize(df.observe(observation := Observation(), *metrics)),
        observation.get,
    )
