"""The classified call log and the two per-lead summaries used by downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions import outcomes
from leadmill.functions.parsing import compact_date
from leadmill.functions.text import empty_to_null
from leadmill.operators.skew import lookup_join
from leadmill.operators.versions import latest_per_key
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump
from leadmill.sources.outputs import Outputs

CALL_EXPORT = "classified_activity"
CALL_EXPORT_SCHEMA = """
    dispid bigint, dealid bigint, userid bigint, outcome string, role string, sentiment string,
    contact_type string, call_date date, loaded_at timestamp_ntz"""

LAST_AGENT_EXPORT = "last_agent"
LAST_AGENT_SCHEMA = """
    dealid bigint, call_date date, userid bigint, agent_first string, agent_last string"""

CONTACT_TYPE_COLUMNS = {
    "admin": terms.ADMIN,
    "contacted": terms.CONTACTED,
    "not_contacted": terms.NOT_CONTACTED,
}


def parse_calls(activity_df: DataFrame) -> DataFrame:
    """Add the lowercased outcome and the parsed call_date to the activity dump."""
    return activity_df.withColumns(
        {
            "outcome": outcomes.normalize_outcome("dispo"),
            "call_date": compact_date("dispo_date"),
        }
    )


def with_contact_type(
    activity_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply `parse_calls` and add contact_type, which is null if the outcome is missing."""
    return parse_calls(activity_df).withColumn(
        "contact_type", outcomes.contact_type("outcome", rules)
    )


def classify_calls(activity_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify every row of the activity dump and project it to the call export schema."""
    return with_contact_type(activity_df, rules).select(
        "dispid",
        "dealid",
        "userid",
        "outcome",
        outcomes.agent_role("outcome", rules).alias("role"),
        outcomes.sentiment("outcome", rules).alias("sentiment"),
        "contact_type",
        "call_date",
        "loaded_at",
    )


def deduplicate_calls(calls_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate calls by dispid, keeping the given columns from the latest version.

    Only the selected columns are shuffled, so pass derived flags rather than their source strings.
    """
    return latest_per_key(calls_df.select("dispid", "loaded_at", *columns), "dispid")


def contact_type_flags() -> list[Column]:
    """One-hot encode contact_type as one boolean column per entry in `CONTACT_TYPE_COLUMNS`."""
    contact_type = F.col("contact_type")
    return [
        (contact_type == label).alias(name)
        for name, label in CONTACT_TYPE_COLUMNS.items()
    ]


def call_recency_key() -> Column:
    """Return a struct that sorts calls by date, with null dates first and ties broken by dispid."""
    return F.struct("call_date", "dispid", "userid")


def get_latest_call_per_lead(calls_df: DataFrame) -> DataFrame:
    """Return the dealid, call_date, dispid and userid of each lead's latest call."""
    latest_df = calls_df.groupBy("dealid").agg(F.max(call_recency_key()).alias("call"))
    return latest_df.select("dealid", "call.*")


def with_agent_names(df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Look up agent_first and agent_last by userid, filling missing names with the default."""
    name_columns = {"agent_first": "fname", "agent_last": "lname"}
    names_df = agents_df.select(
        "userid",
        *(
            empty_to_null(source).alias(target)
            for target, source in name_columns.items()
        ),
    )
    joined_df = lookup_join(df, names_df, "userid", "left").select(
        *df.columns, *name_columns
    )
    return joined_df.fillna(terms.DEFAULT_AGENT_NAME, list(name_columns))


def find_last_agents(
    activity_df: DataFrame, agents_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the date and agent of each lead's latest non-administrative call."""
    is_lead_facing = outcomes.is_lead_facing("outcome", rules).alias("lead_facing")
    calls_df = deduplicate_calls(
        parse_calls(activity_df), "dealid", "userid", "call_date", is_lead_facing
    )
    latest_df = get_latest_call_per_lead(
        calls_df.where(F.col("lead_facing") & F.col("dealid").isNotNull())
    )
    return with_agent_names(latest_df.drop("dispid"), agents_df)


def count_contact_types(classified_df: DataFrame) -> DataFrame:
    """Count each lead's calls by contact type, returning null instead of zero."""
    calls_df = deduplicate_calls(
        classified_df, "dealid", *contact_type_flags()
    ).dropna()
    counts = [
        F.nullifzero(F.count_if(name)).alias(name) for name in CONTACT_TYPE_COLUMNS
    ]
    return calls_df.groupBy("dealid").agg(*counts)


def classified_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the call log with each outcome's agent role, sentiment and contact type.

    Duplicate rows and older versions of a call are retained; loaded_at distinguishes them.
    """
    calls_df = classify_calls(read_dump(spark, input_dir, "activity"), rules)
    return Outputs(spark, output_dir).export(CALL_EXPORT, calls_df, CALL_EXPORT_SCHEMA)


def contact_type_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export each lead's counts of contacted, not contacted and administrative calls.

    Reads the classified call export from `exports_dir`, or generates it first if that is None.
    """
    store = Outputs(spark, output_dir)
    if exports_dir is None:
        classified_activity(spark, input_dir, store.location, rules)
    calls_df = Outputs(spark, exports_dir or store.location).read(
        CALL_EXPORT, CALL_EXPORT_SCHEMA
    )
    return store.export("contact_type_counts", count_contact_types(calls_df))


def last_agent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the agent who last called each lead; audience lists use the name to sign messages."""
    agents_df = read_dump(spark, input_dir, "agents")
    last_agents_df = find_last_agents(
        read_dump(spark, input_dir, "activity"), agents_df, rules
    )
    return Outputs(spark, output_dir).export(
        LAST_AGENT_EXPORT, last_agents_df, LAST_AGENT_SCHEMA
    )
