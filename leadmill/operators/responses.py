"""Match messages to the events within their response window, using equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join, materialize_for_size_stats


def is_in_response_window(
    event_date: Column, sent_at: Column, window_days: int
) -> Column:
    """Check that `event_date`, taken at midnight, is after `sent_at` by less than `window_days`."""
    midnight = event_date.cast("timestamp_ntz")
    return (midnight > sent_at) & (
        F.date_sub(event_date, window_days).cast("timestamp_ntz") < sent_at
    )


def with_response_counts(
    touches: DataFrame, calls: DataFrame, window_days: int
) -> DataFrame:
    """Add `responses`: the number of the lead's calls for which `is_in_response_window` holds.

    Calls are pre-aggregated by every send date they could be a response to, so each touch joins to
    one row and no touch-call pairs are generated.
    """
    send_days = F.sequence(
        F.date_sub("call_date", window_days), F.date_sub("call_date", 1)
    )
    is_last_day = F.datediff("call_date", "_send_day") == window_days
    counts_by_send_day = materialize_for_size_stats(
        calls.select("dealid", "call_date", F.explode(send_days).alias("_send_day"))
        .groupBy("dealid", "_send_day")
        .agg(
            F.count("*").alias("_in_reach"),
            F.count_if(is_last_day).alias("_on_last_day"),
        )
    )
    dated_touches = touches.withColumn("_send_day", F.col("sent_at").cast("date"))
    # For a send at midnight, the last day starts exactly `window_days` later, outside the window.
    includes_last_day = is_in_response_window(
        F.date_add("_send_day", window_days), F.col("sent_at"), window_days
    )
    late_count = F.when(includes_last_day, 0).otherwise(F.col("_on_last_day"))
    return lookup_join(
        dated_touches, counts_by_send_day, ["dealid", "_send_day"], "left"
    ).select(
        *touches.columns,
        F.zeroifnull(F.col("_in_reach") - late_count).alias("responses"),
    )


def with_response_counts_by_lead(
    touches: DataFrame, calls: DataFrame, window_days: int
) -> DataFrame:
    """Like `with_response_counts`, for tables co-bucketed by lead with no hot keys.

    Joining on lead and day would shuffle both tables. This joins on the lead alone, after
    aggregating each lead's calls into one array of daily counts.
    """
    daily_counts = F.collect_list(F.struct("call_date", "count")).alias("_daily")
    calls_by_lead = (
        calls.groupBy("dealid", "call_date").count().groupBy("dealid").agg(daily_counts)
    )
    days_in_window = F.filter(
        "_daily",
        lambda day: is_in_response_window(day.call_date, F.col("sent_at"), window_days),
    )
    responses = F.aggregate(
        days_in_window["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return touches.join(calls_by_lead.hint("shuffle_hash"), "dealid", "left").select(
        *touches.columns, F.zeroifnull(responses).alias("responses")
    )
