"""Build each case's event history from its delimited status history, milestones and two logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.parsing import compact_date, days_between
from leadmill.functions.text import prevent_pushdown, strip, title_case
from leadmill.operators.recode import map_aliases
from leadmill.operators.skew import lookup_join
from leadmill.operators.timeline import Timeline
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump

DEFAULT_AS_OF = date(2018, 8, 22)

# Tie-break order for same-day events: the admin log, then the case record, then the other logs.
ADMIN_LOG_RANK = 0
CASE_RECORD_RANK = 1
OTHER_LOG_RANK = 2
EVENT_ORDER = ("event_date", "source_rank", "position", "stage")


def read_live_cases(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the cases that are neither cancelled nor unpaid. A null status counts as live."""
    status = F.col("status")
    cases = read_dump(spark, input_dir, "property_cases")
    return cases.where(status.isNull() | ~status.isin(*rules.dead_case_statuses))


def extract_case_attributes(cases: DataFrame) -> DataFrame:
    """Return each case's status, sold flag, property_type, resort_family and start_date."""
    is_transfer = F.col("mt_tr") == terms.TRANSFER_TYPE
    return cases.select(
        "propertyid",
        "status",
        F.col("status").eqNullSafe(terms.SOLD_CASE_STATUS).alias("sold"),
        F.when(is_transfer, "Transfer").otherwise("Mortgage").alias("property_type"),
        title_case(strip("resortfamily")).alias("resort_family"),
        compact_date("startdate").alias("start_date"),
    )


def history_segments() -> Column:
    """Split statusarray into 'label,date[,extra]' segments, skipping the header segment."""
    segments = F.split(F.coalesce("statusarray", F.lit("")), r"\|")
    return F.slice(segments, 2, F.size(segments))


def build_stage_events(
    cases: DataFrame,
    case_log: DataFrame,
    aliases: DataFrame,
    stages: Sequence[str],
    as_of: date = DEFAULT_AS_OF,
    fixed_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the dated events in the given stages, as propertyid and the `EVENT_ORDER` columns.

    Events come from the records in `cases` and from all rows of `case_log`. Labels are mapped to
    stages using `fixed_labels`, falling back to `aliases`.
    """
    is_admin = F.col("log_name") == "admin"
    log_entries = case_log.select(
        "propertyid",
        F.when(is_admin, ADMIN_LOG_RANK).otherwise(OTHER_LOG_RANK).alias("source_rank"),
        F.col("entry_id").alias("position"),
        F.col("dispo").alias("label"),
        F.col("log_date").alias("day"),
    )
    overrides = [
        F.when(F.col("label") == label, stage)
        for label, stage in (fixed_labels or {}).items()
    ]
    entries = log_entries.unionByName(_extract_case_entries(cases, as_of))
    return (
        map_aliases(entries, aliases, "stage", "label", "stage")
        .withColumn("stage", F.coalesce(*overrides, "stage"))
        .where(F.col("stage").isin(*stages) & F.col("propertyid").isNotNull())
        .withColumn("event_date", prevent_pushdown(compact_date("day")))
        .where(F.col("event_date").isNotNull())
        .select("propertyid", *EVENT_ORDER)
    )


def read_stage_events(
    spark: SparkSession,
    input_dir: str,
    cases: DataFrame,
    stages: Sequence[str],
    as_of: date = DEFAULT_AS_OF,
    fixed_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the logs in `input_dir`, filter them to `cases` and apply `build_stage_events`."""
    case_log = read_dump(spark, input_dir, "case_log")
    filtered_log = lookup_join(
        case_log, cases.select("propertyid"), "propertyid", "left_semi"
    )
    aliases = read_dump(spark, input_dir, "label_aliases")
    return build_stage_events(cases, filtered_log, aliases, stages, as_of, fixed_labels)


def read_live_events(
    spark: SparkSession,
    input_dir: str,
    stages: Sequence[str],
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read the stage events of the live cases in `input_dir`; see `build_stage_events`."""
    return read_stage_events(
        spark, input_dir, read_live_cases(spark, input_dir, rules), stages, as_of
    )


def compute_stage_gaps(events: DataFrame) -> DataFrame:
    """Return (propertyid, stage, gap_days) rows that sum to the days taken to reach each stage.

    The whole gap is attributed to a day's first event, so events are deduplicated to the first
    per case, day, source rank and stage. This bounds each window partition by its date range.
    """
    event_window = Window.partitionBy("propertyid").orderBy(*EVENT_ORDER)
    gap_days = days_between(F.lag("event_date").over(event_window), "event_date")
    return (
        events.groupBy("propertyid", "event_date", "source_rank", "stage")
        .agg(F.min("position").alias("position"))
        .select("propertyid", "stage", F.zeroifnull(gap_days).alias("gap_days"))
    )


def read_cases_with_days_to_close(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the attributes and days_to_close of live cases that have events and a start date.

    Attributes come from `extract_case_attributes`. days_to_close runs from the start date to the
    first closing. It is null if the case never closed and negative if it closed before its start.
    """
    cases = read_live_cases(spark, input_dir, rules)
    closings = (
        read_stage_events(spark, input_dir, cases, (*terms.CASE_STAGES, terms.TODAY))
        .groupBy("propertyid")
        .agg(
            F.min(F.when(F.col("stage") == terms.CLOSED, F.col("event_date"))).alias(
                "closed_on"
            )
        )
    )
    return (
        extract_case_attributes(cases)
        .where(F.col("start_date").isNotNull())
        .join(closings, "propertyid")
        .withColumn("days_to_close", days_between("start_date", "closed_on"))
    )


def build_stage_visits(events: DataFrame) -> Timeline:
    """Collapse consecutive events in the same stage into one visit, keeping the first event.

    from_stage and from_date are the previous visit's stage and start date; both are null for a
    case's first visit.
    """
    return (
        Timeline.of(events, "propertyid", *EVENT_ORDER)
        .with_previous("from_stage", "stage")
        .where(~F.col("stage").eqNullSafe(F.col("from_stage")))
        .with_previous("from_date", "event_date")
    )


def case_stage_events(
    spark: SparkSession,
    input_dir: str,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each live case's events with a sequence number and the days since the previous one.

    The as-of date appears as an event with the stage 'Today'. Duplicate log rows are kept.
    """
    events = read_live_events(
        spark, input_dir, (*terms.CASE_STAGES, terms.TODAY), as_of, rules
    )
    gap_days = F.zeroifnull(days_between("previous_date", "event_date"))
    return (
        Timeline.of(events, "propertyid", *EVENT_ORDER)
        .with_position("seq")
        .with_previous("previous_date", "event_date")
        .rows()
        .select("propertyid", "seq", "stage", "event_date", gap_days.alias("gap_days"))
    )


def _extract_case_entries(cases: DataFrame, as_of: date) -> DataFrame:
    """Explode milestones and history segments into rows.

    A single-character statusarray marks a case with no entries, so such cases are skipped.
    """
    milestones = F.array(
        F.concat_ws(",", F.lit(terms.SALE_DATE), "startdate"),
        F.concat_ws(",", F.lit(terms.DOC_DATE), "doc_date"),
        F.lit(f"{terms.TODAY},{as_of:%Y%m%d}"),
    )
    entries = F.posexplode(F.concat(milestones, history_segments())).alias(
        "position", "entry"
    )
    # The date is the eight characters after the first comma; a comma among them makes it invalid.
    comma_pos = F.instr("entry", ",")
    return (
        cases.where(~F.length("statusarray").eqNullSafe(1))
        .select("propertyid", entries)
        .select(
            "propertyid",
            F.lit(CASE_RECORD_RANK).alias("source_rank"),
            "position",
            F.substring_index("entry", ",", 1).alias("label"),
            F.when(comma_pos > 0, F.substring("entry", comma_pos + 1, 8)).alias("day"),
        )
    )
