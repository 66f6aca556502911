"""Agent performance and contact rate reports. Calls are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.outcomes import sentiment
from leadmill.functions.text import is_full_match
from leadmill.operators.timeline import Timeline
from leadmill.plans.calls.log import deduplicate_calls, parse_calls, with_contact_type
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump

CLOCK_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def agent_scorecard(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each agent's monthly calls, leads, contacts, appointments and sales, ranked by sales.

    Agents tied on sales share a rank. Former agents appear with null names.
    """
    metric_conditions = {
        "contacted": F.col("contact_type") == terms.CONTACTED,
        "positive": sentiment("outcome", rules) == terms.POSITIVE,
        "appointments": F.col("outcome").contains(terms.APPOINTMENT_SET),
        "completed_sales": F.col("outcome") == terms.COMPLETED_SALE,
    }
    calls_df = deduplicate_calls(
        with_contact_type(read_dump(spark, input_dir, "activity"), rules),
        "userid",
        "dealid",
        F.trunc("call_date", "month").alias("call_month"),
        *(condition.alias(name) for name, condition in metric_conditions.items()),
    )
    # Each window partition holds one row per agent, regardless of the month's call volume.
    rank_window = Window.partitionBy("call_month").orderBy(F.desc("completed_sales"))
    return (
        calls_df.dropna(subset=["userid", "call_month"])
        .groupBy("userid", "call_month")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("dealid").alias("leads"),
            *(F.count_if(name).alias(name) for name in metric_conditions),
        )
        .withColumn("sales_rank", F.rank().over(rank_window).cast("bigint"))
        .join(read_dump(spark, input_dir, "agents"), "userid", "left")
        .select(
            "userid",
            "call_month",
            "fname",
            "lname",
            "calls",
            "leads",
            *metric_conditions,
            "sales_rank",
        )
    )


def best_call_times(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the contact rate of call attempts by weekday (1 is Monday) and hour.

    Administrative calls and calls without a date or a valid HH:mm:ss time are excluded.
    """
    is_attempt = F.col("contact_type") != terms.ADMIN
    has_valid_time = is_full_match("time_est", CLOCK_TIME_PATTERN)
    attempts_df = deduplicate_calls(
        with_contact_type(read_dump(spark, input_dir, "activity"), rules),
        (F.weekday("call_date") + 1).alias("call_weekday"),
        F.when(has_valid_time, F.substring("time_est", 1, 2))
        .cast("int")
        .alias("call_hour"),
        F.when(is_attempt, F.col("contact_type") == terms.CONTACTED).alias("reached"),
    ).dropna()
    return (
        attempts_df.groupBy("call_weekday", "call_hour")
        .agg(F.count("*").alias("attempts"), F.count_if("reached").alias("contacted"))
        .withColumn("contact_rate", F.col("contacted") / F.col("attempts"))
    )


def attempts_to_reach(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the contact rate by attempt number for leads not yet contacted.

    Shows when further attempts stop being worthwhile. A lead's dated attempts are ordered by date,
    then dispid, and counted up to and including the first successful contact.
    """
    is_attempt = F.col("contact_type") != terms.ADMIN
    attempts_df = deduplicate_calls(
        with_contact_type(read_dump(spark, input_dir, "activity"), rules),
        "dealid",
        "call_date",
        F.when(is_attempt, F.col("contact_type") == terms.CONTACTED)
        .cast("int")
        .alias("reached"),
    )
    return (
        Timeline.of(
            attempts_df.drop("loaded_at").dropna(), "dealid", "call_date", "dispid"
        )
        .with_position("attempt")
        .with_running_sum("reached_so_far", F.col("reached"))
        .rows()
        .where(F.col("reached_so_far") == F.col("reached"))
        .groupBy("attempt")
        .agg(
            F.count("*").alias("calls"),
            F.sum("reached").alias("first_contacts"),
            F.avg("reached").alias("contact_rate"),
        )
    )


def appointment_handoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count completed sales by the agent who set the appointment and the agent who closed.

    The fronter is the agent who set the lead's last appointment on or before the sale date, or
    null if there was none. Calls are pre-aggregated by day to bound each lead's window partition.
    """
    calls_df = deduplicate_calls(
        parse_calls(read_dump(spark, input_dir, "activity")),
        "dealid",
        "userid",
        "call_date",
        (F.col("outcome") == terms.COMPLETED_SALE).alias("is_sale"),
        F.col("outcome").contains(terms.APPOINTMENT_SET).alias("is_appointment"),
    ).dropna(subset=["dealid", "call_date"])
    appointment = F.when(
        F.col("is_appointment"), F.struct("call_date", "dispid", "userid")
    )
    cumulative_window = Window.partitionBy("dealid").orderBy("call_date")
    days_to_sale = F.datediff("call_date", "appointment.call_date")
    mean_days_to_sale = F.sum(days_to_sale * F.col("sales")) / F.sum(
        F.when(days_to_sale.isNotNull(), F.col("sales"))
    )
    return (
        calls_df.where(F.col("is_sale") | F.col("is_appointment"))
        .groupBy("dealid", "call_date", "userid")
        .agg(
            F.count_if("is_sale").alias("sales"),
            F.max(appointment).alias("appointment"),
        )
        .withColumn("appointment", F.max("appointment").over(cumulative_window))
        .where(F.col("sales") > 0)
        .withColumns(
            {"fronter_id": F.col("appointment.userid"), "closer_id": F.col("userid")}
        )
        .groupBy("fronter_id", "closer_id")
        .agg(
            F.sum("sales").alias("completed_sales"),
            mean_days_to_sale.alias("mean_days_to_sale"),
        )
    )
