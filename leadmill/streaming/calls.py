"""Streaming jobs that process incoming call files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.functions.outcomes import is_lead_facing
from leadmill.operators.merge import stored_matches
from leadmill.plans.calls import log
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.loads import load_known_contacts
from leadmill.plans.graph.tables import build_call_edges
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.streaming.batch_folder import BatchPartitionedTable
from leadmill.streaming.corrections import (
    track_versions,
    maintain_totals,
    stream_version_changes,
)
from leadmill.streaming.runner import Landing

# `resets` invalidates the lead's rows from earlier batches. A row with no dispid is a tombstone.
LAST_AGENT_LOG_SCHEMA = """
    dealid bigint, call_date date, dispid bigint, userid bigint, agent_first string,
    agent_last string, resets boolean"""
LEAD_CALL_LOG_SCHEMA = (
    "dealid bigint, call_date date, dispid bigint, userid bigint, copies bigint"
)
DAILY_OUTCOME_SCHEMA = """
    call_date date, role string, sentiment string, contact_type string, calls bigint"""

# Each row is an interval within a spell (a session of calls). It counts the calls that share an
# `earlier_date`: the same call's previous date, before the interval.
SPELL_LOG_SCHEMA = (
    "dealid bigint, first_date date, last_date date, earlier_date date, calls bigint"
)

MAX_GAP_DAYS = 7


def stream_activity_edges(
    spark: SparkSession, landing: Landing, input_dir: str, graph_dir: str
) -> DataFrame:
    """Upsert incoming calls into the graph's call edges, ignoring stale versions."""
    graph = StoredGraph(spark, graph_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        graph.upsert_call_edges(
            build_call_edges(batch_df, load_known_contacts(graph, input_dir))
        )

    calls = log.parse_calls(landing.read(spark, "activity"))
    versions = calls.select(*graph.call_edge_table.schema.names)
    landing.run_batches(
        versions, process_batch, f"{graph.call_edge_table.location}/checkpoint"
    )
    return graph.call_edges().drop("loaded_at")


def stream_last_agent(
    spark: SparkSession,
    landing: Landing,
    input_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each lead's last agent as calls and corrections arrive.

    Each batch appends its latest call per lead. A lead's history is read only if a correction
    backdates or retracts its current latest call. The lead then falls back to its latest remaining
    call, or is removed if it has none.
    """
    agent_log = _get_last_agent_log(spark, output_dir)
    history = BatchPartitionedTable(
        spark, f"{output_dir}/live_last_agent/calls", LEAD_CALL_LOG_SCHEMA
    )

    def to_log_entries(calls: DataFrame, weight: int) -> DataFrame:
        lead_calls = calls.dropna(subset="dealid").select(
            "dealid", "call_date", "dispid", "userid"
        )
        return lead_calls.withColumn("copies", F.lit(weight).cast("bigint"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added = to_log_entries(batch_df.select("dispid", "new.*"), 1)
        retracted = to_log_entries(batch_df.select("dispid", "old.*"), -1)
        history.write(added.union(retracted), batch_id)
        current = _get_latest_since_reset(_read_for_leads(agent_log, retracted))
        corrected = current.join(retracted, ["dealid", "dispid"], "left_semi")
        # Rank the retracted version with the new calls. If it is still the latest, nothing in
        # this batch supersedes it.
        is_new = F.col("copies") > 0
        latest_calls = materialize(
            added.union(to_log_entries(corrected, 0))
            .groupBy("dealid")
            .agg(
                F.max(F.struct("call_date", "dispid", "copies", "userid")).alias(
                    "call"
                ),
                F.bool_or(~is_new).alias("resets"),
            )
            .select("dealid", "call.*", "resets")
        )
        tombstones = latest_calls.where(~is_new).select("dealid", "resets")
        candidates = latest_calls.where(is_new).unionByName(
            tombstones, allowMissingColumns=True
        )
        candidates = candidates.unionByName(
            _compute_net_calls(_read_for_leads(history, tombstones)),
            allowMissingColumns=True,
        )
        enriched = log.with_agent_names(
            candidates, read_dump(spark, input_dir, "agents")
        )
        agent_log.write(
            _get_latest_since_reset(enriched.withColumn("batch", F.lit(batch_id))),
            batch_id,
        )

    # Keep back-office activity with a null dealid, since it may correct an earlier version.
    lead_id = F.when(is_lead_facing("outcome", rules), F.col("dealid")).alias("dealid")
    calls = log.parse_calls(landing.read(spark, "activity"))
    records = calls.select("dispid", "loaded_at", lead_id, "call_date", "userid")
    checkpoint = f"{output_dir}/live_last_agent/checkpoint"
    landing.run_updates(
        stream_version_changes(records, "dispid"), process_batch, checkpoint
    )
    return live_last_agents(spark, output_dir)


def live_last_agents(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Return each lead's last agent as of the latest `stream_last_agent` batch."""
    current = _get_latest_since_reset(_get_last_agent_log(spark, stream_dir).read())
    return current.where(F.col("dispid").isNotNull()).drop("dispid", "resets")


def stream_daily_outcomes(
    spark: SparkSession, landing: Landing, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain daily call counts by role, sentiment and contact type.

    A correction decrements the call's old group and increments its new one.
    """
    table = Dataset(spark, f"{output_dir}/live_daily_outcomes", DAILY_OUTCOME_SCHEMA)
    group_cols = ("call_date", "role", "sentiment", "contact_type")
    calls = log.classify_calls(landing.read(spark, "activity"), rules)
    records = calls.select("dispid", "loaded_at", *group_cols)
    maintain_totals(
        landing, stream_version_changes(records, "dispid"), table, group_cols, "calls"
    )
    return table.read()


def stream_call_spells(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Sessionize each lead's calls into spells that end after more than a week of inactivity.

    Each batch appends intervals built from its own calls, without reading any lead's history.
    Intervals are merged on read, so a late-arriving call can merge two spells.
    """
    calls = log.parse_calls(landing.read(spark, "activity"))
    valid_calls = calls.select("dispid", "dealid", "call_date").dropna()
    call_dates = (
        track_versions(valid_calls, "dispid", "dealid")
        .select("dispid", "dealid", "earlier", F.inline(F.array_distinct("versions")))
        .withColumn(
            "is_new", ~F.array_contains("earlier.call_date", F.col("call_date"))
        )
        .drop("earlier")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_interval_log(spark, output_dir).write(
            _merge_intervals(_build_new_intervals(batch_df)), batch_id
        )

    landing.run_updates(
        call_dates, process_batch, f"{output_dir}/live_call_spells/checkpoint"
    )
    return live_call_spells(spark, output_dir)


def live_call_spells(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Return all spells, including open ones, as of the latest `stream_call_spells` batch."""
    spells = _merge_intervals(_get_interval_log(spark, stream_dir).read()).groupBy(
        "dealid", "first_date"
    )
    return spells.agg(
        F.max("last_date").alias("last_date"), F.sum("calls").alias("calls")
    )


def _get_last_agent_log(spark: SparkSession, output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        spark, f"{output_dir}/live_last_agent/changes", LAST_AGENT_LOG_SCHEMA
    )


def _read_for_leads(table: BatchPartitionedTable, calls: DataFrame) -> DataFrame:
    return stored_matches(table.read(), calls.select("dealid").distinct(), ["dealid"])


def _get_latest_since_reset(df: DataFrame) -> DataFrame:
    call = F.struct("call_date", "dispid", "userid", "agent_first", "agent_last")
    agg_exprs = F.max("call").alias("call"), F.bool_or("resets").alias("resets")
    last_reset = F.max(F.when(F.col("resets"), F.col("batch"))).over(
        Window.partitionBy("dealid")
    )
    return (
        df.withColumn("call", call)
        .groupBy("dealid", "batch")
        .agg(*agg_exprs)
        .withColumn("last_reset", F.zeroifnull(last_reset))
        .where(F.col("batch") >= F.col("last_reset"))
        .groupBy("dealid")
        .agg(*agg_exprs)
        .select("dealid", "call.*", "resets")
    )


def _compute_net_calls(entries: DataFrame) -> DataFrame:
    calls = entries.groupBy("dealid", "call_date", "dispid", "userid")
    return calls.agg(F.sum("copies").alias("copies")).where(F.col("copies") != 0)


def _get_interval_log(spark: SparkSession, output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        spark, f"{output_dir}/live_call_spells/changes", SPELL_LOG_SCHEMA
    )


def _build_new_intervals(call_dates: DataFrame) -> DataFrame:
    """Build a one-day interval for each new date, given all dates of the updated calls.

    If a new date becomes the predecessor of an existing one, the existing date's interval is
    retracted and re-emitted with its updated `earlier_date`.
    """
    day, is_new = F.col("call_date"), F.col("is_new")
    call_window = Window.partitionBy("dispid", "dealid").orderBy(day)
    preceding = call_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_dates = {
        "now": F.max(day).over(preceding),
        "so_far": F.max(F.when(~is_new, day)).over(preceding),
    }
    addition, retraction = (
        F.struct(F.col(name).alias("earlier_date"), F.lit(delta).alias("calls"))
        for name, delta in zip(prev_dates, (1, -1))
    )
    entries = F.when(is_new, F.array(addition)).otherwise(F.array(addition, retraction))
    return (
        call_dates.withColumns(prev_dates)
        .where(is_new | ~F.col("now").eqNullSafe(F.col("so_far")))
        .select(
            "dealid", day.alias("first_date"), day.alias("last_date"), F.inline(entries)
        )
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Align intervals to their spell's start date and merge them, counting a call once per spell.

    Intervals are pre-aggregated by key, so the size of a lead's window partition is bounded by its
    distinct dates rather than its call volume.
    """
    key_cols = ("dealid", "first_date", "earlier_date")
    total_calls = F.sum("calls").alias("calls")
    last_date = F.max("last_date").alias("last_date")
    lead_window = Window.partitionBy("dealid").orderBy("first_date")
    prev_max_date = F.max("last_date").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_spell = F.datediff("first_date", prev_max_date) <= MAX_GAP_DAYS
    is_duplicate = F.col("earlier_date") >= F.col("first_date")
    reset_values = {"earlier_date": None, "calls": 0}
    return (
        intervals.groupBy(*key_cols)
        .agg(last_date, total_calls)
        .withColumn("start", F.when(is_same_spell, None).otherwise(F.col("first_date")))
        .withColumn("first_date", F.max("start").over(lead_window))
        .withColumns(
            {
                c: F.when(is_duplicate, value).otherwise(F.col(c))
                for c, value in reset_values.items()
            }
        )
        .groupBy(*key_cols)
        .agg(last_date, total_calls)
    )
