"""Process mining reports for cases: stage transitions, daily backlog and expected time to close."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.plans.cases.events import (
    DEFAULT_AS_OF,
    EVENT_ORDER,
    read_live_events,
    build_stage_visits,
)
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.files import materialize


def stage_transitions(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and mean duration in days of the transitions between each pair of stages.

    move_share is the pair's share of all transitions out of its from_stage.
    """
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_stage"))
    return (
        build_stage_visits(
            read_live_events(spark, input_dir, terms.CASE_STAGES, rules=rules)
        )
        .rows()
        .where(F.col("from_stage").isNotNull())
        .groupBy("from_stage", F.col("stage").alias("to_stage"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("propertyid").alias("case_count"),
            F.avg(F.datediff("event_date", "from_date")).alias("mean_days"),
        )
        .withColumn("move_share", F.col("moves") / total_outgoing)
    )


def case_backlog_by_day(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    stale_after: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the open cases in each stage on each day up to the as-of date.

    A case is stale once its last event is more than `stale_after` days old. Counts are running
    sums of +1/-1 deltas at interval boundaries, which avoids exploding each case into daily rows.
    """
    end_exclusive = F.date_add(F.lit(as_of), 1)
    next_date = F.lead("event_date").over(
        Window.partitionBy("propertyid").orderBy("event_date")
    )
    intervals = (
        read_live_events(spark, input_dir, terms.CASE_STAGES, rules=rules)
        .where(F.col("event_date") < end_exclusive)
        .groupBy("propertyid", "event_date")
        .agg(F.max_by("stage", F.struct(*EVENT_ORDER)).alias("stage"))
        .withColumn("left_on", F.coalesce(next_date, end_exclusive))
        .where(F.col("stage") != terms.CLOSED)
    )

    def build_delta(day: Column, open_delta: int, stale_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("opened"),
            F.lit(stale_delta).alias("stale"),
        )

    # If an interval ends before going stale, its stale +1 and -1 fall on the same day and cancel.
    stale_from = F.least(F.date_add("event_date", stale_after + 1), "left_on")
    deltas = F.array(
        build_delta(F.col("event_date"), open_delta=1, stale_delta=0),
        build_delta(stale_from, open_delta=0, stale_delta=1),
        build_delta(F.col("left_on"), open_delta=-1, stale_delta=-1),
    )
    stage_window = Window.partitionBy("stage").orderBy("day")
    backlog = (
        intervals.select("stage", F.inline(deltas))
        .groupBy("stage", "day")
        .agg(
            F.sum(F.sum("opened")).over(stage_window).alias("open_cases"),
            F.sum(F.sum("stale")).over(stage_window).alias("stale_cases"),
            F.date_sub(F.lead("day").over(stage_window), 1).alias("last_day"),
        )
    )
    days = F.explode(F.sequence("day", "last_day")).alias("backlog_date")
    return backlog.where(F.col("open_cases") > 0).select(
        days, "stage", "open_cases", "stale_cases"
    )


def expected_days_to_close(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the days each open case takes from entering its current stage to closing.

    The transitions of closed cases, up to their first closing, form an absorbing Markov chain
    with cycles. The expected time to 'Closed' is solved exactly. It is null for a stage with no
    outgoing transitions among those cases.
    """
    closed_flag = (F.col("stage") == terms.CLOSED).cast("int")
    visits = materialize(
        build_stage_visits(
            read_live_events(spark, input_dir, terms.CASE_STAGES, rules=rules)
        )
        .with_running_sum("closings_so_far", closed_flag)
        .with_total("closings", closed_flag)
        .rows()
        .where(F.col("closings_so_far") == closed_flag)
    )
    closed_case_transitions = visits.where(
        (F.col("closings") > 0) & F.col("from_stage").isNotNull()
    )
    days_by_stage = _solve_expected_days_to_close(closed_case_transitions)
    branches = [
        F.when(F.col("last.stage") == stage, days)
        for stage, days in days_by_stage.items()
    ]
    return (
        visits.where(F.col("closings") == 0)
        .groupBy("propertyid")
        .agg(F.max(F.struct(*EVENT_ORDER)).alias("last"))
        .select(
            "propertyid",
            "last.stage",
            F.col("last.event_date").alias("entered_on"),
            F.coalesce(*branches, F.lit(None).cast("double")).alias("expected_days"),
        )
    )


def _solve_expected_days_to_close(transitions: DataFrame) -> dict[str, float]:
    """Solve the linear system E[s] = mean(days + E[next stage]) on the driver.

    Only one row per pair of the sixteen stages is collected.
    """
    totals = (
        transitions.groupBy("from_stage", "stage")
        .agg(F.count("*"), F.sum(F.datediff("event_date", "from_date")))
        .collect()
    )
    stages = sorted({row.from_stage for row in totals})
    coefficients = np.zeros((len(stages), len(stages)))
    total_days = np.zeros(len(stages))
    for from_stage, to_stage, count, days in totals:
        from_idx = stages.index(from_stage)
        total_days[from_idx] += days
        coefficients[from_idx, from_idx] += count
        if to_stage != terms.CLOSED:
            coefficients[from_idx, stages.index(to_stage)] -= count
    return dict(
        zip(stages, np.linalg.solve(coefficients, total_days).clip(min=0).tolist())
    )
