"""Lead-to-sale conversion rates and time-to-sale metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.contacts import valid_phone
from leadmill.functions.parsing import extract_first_amount, is_flag_set
from leadmill.plans.calls.log import deduplicate_calls, with_contact_type
from leadmill.plans.leads.cleansing import (
    read_cleansed_leads,
    with_sale_metrics,
    with_source,
)
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump, read_feed

COHORT_HORIZONS = (7, 30, 60, 90, 180, 365)

# Inclusive upper bound of each wait band, in days; longer waits fall into '31+'.
WAIT_BANDS = {"0": 0, "1": 1, "2-7": 7, "8-30": 30}

# Inclusive lower bound of each annual fee band.
FEE_BANDS = (0, 500, 750, 1000, 1500, 2000, 3000)


def channel_funnel(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate leads, contacts, appointments, sales and revenue by brand, source and month created.

    The grain column identifies the rollup level: month, source, brand or all. Calls are not
    deduplicated, so every delivered version counts. Cancelled sales are excluded from revenue.
    """
    call_flags = (
        with_contact_type(read_dump(spark, input_dir, "activity"), rules)
        .groupBy("dealid")
        .agg(
            F.bool_or(F.col("contact_type") == terms.CONTACTED).alias("reached"),
            F.bool_or(F.col("outcome").contains(terms.APPOINTMENT_SET)).alias("booked"),
        )
    )
    is_sold = F.col("salesdate").isNotNull()
    is_cancelled = is_flag_set("cancelsale")
    metrics = {
        "leads": F.count("*"),
        "reached": F.count_if("reached"),
        "booked": F.count_if("booked"),
        "sold": F.count_if(is_sold),
        "cancelled": F.count_if(is_sold & is_cancelled),
        "revenue": F.sum(
            F.when(is_sold & ~is_cancelled, F.col("revenue")).otherwise(0)
        ),
    }
    dimensions = ("brand", "source", "created_month")
    grain = (
        F.when(F.grouping("brand") == 1, "all")
        .when(F.grouping("source") == 1, "brand")
        .when(F.grouping("created_month") == 1, "source")
        .otherwise("month")
    )
    # Spark's rollup emits no grand total for empty input, so add a row of zeros to guarantee one.
    zero_row = spark.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in metrics)
    )
    return (
        read_cleansed_leads(spark, input_dir, rules)
        .withColumn("created_month", F.trunc("datecr", "month"))
        .join(call_flags, "dealid", "left")
        .groupBy(*dimensions)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metrics))
        .where((F.col("leads") > 0) | (F.col("grain") == "all"))
        .select("grain", *dimensions, *metrics)
        .withColumn("sale_rate", F.try_divide("sold", "leads"))
    )


def lead_cohort_sales(
    spark: SparkSession, input_dir: str, as_of: date = date(2019, 1, 31)
) -> DataFrame:
    """Compute each monthly lead cohort's conversion rate within 7, 30, ... 365 days.

    A lead is observed for a horizon only if that horizon has fully elapsed by `as_of`, so
    right-censoring doesn't understate the rates of recent cohorts.
    """
    lead_counts = (
        with_sale_metrics(read_dump(spark, input_dir, "deals"))
        .where(F.col("datecr").isNotNull())
        .groupBy("datecr", F.datediff("salesdate", "datecr").alias("days_to_sale"))
        .count()
    )
    is_observed = F.date_add("datecr", F.col("horizon_days")) <= F.lit(as_of)
    is_sold = is_observed & F.col("days_to_sale").between(0, F.col("horizon_days"))
    return (
        lead_counts.withColumn("horizon_days", F.explode(F.lit(list(COHORT_HORIZONS))))
        .groupBy(F.trunc("datecr", "month").alias("cohort_month"), "horizon_days")
        .agg(
            F.sum("count").alias("leads"),
            F.sum(F.when(is_observed, F.col("count")).otherwise(0)).alias("observed"),
            F.sum(F.when(is_sold, F.col("count")).otherwise(0)).alias("sold"),
        )
        .withColumn("sale_rate", F.try_divide("sold", "observed"))
    )


def speed_to_first_call(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute conversion rates by acquisition source and days from lead creation to first call.

    Admin activity and calls dated before the lead's creation are excluded.
    """
    calls = deduplicate_calls(
        with_contact_type(read_dump(spark, input_dir, "activity"), rules),
        "dealid",
        F.when(F.col("contact_type") != terms.ADMIN, F.col("call_date")).alias(
            "called_on"
        ),
    )
    call_dates = calls.select("dealid", "called_on").dropna().distinct()
    leads = (
        with_source(with_sale_metrics(read_dump(spark, input_dir, "deals")), rules)
        .where(F.col("datecr").isNotNull())
        .select("dealid", "source", "was_sold", "datecr")
    )
    days_to_call = F.datediff("called_on", "datecr")
    wait_band = F.coalesce(
        *(
            F.when(F.col("wait") <= max_days, name)
            for name, max_days in WAIT_BANDS.items()
        ),
        F.when(F.col("wait").isNull(), "never").otherwise("31+"),
    )
    return (
        leads.join(call_dates, "dealid", "left")
        .groupBy("dealid", "source", "was_sold")
        .agg(F.min(F.when(days_to_call >= 0, days_to_call)).alias("wait"))
        .groupBy("source", wait_band.alias("wait_band"))
        .agg(
            F.count("*").alias("leads"),
            F.sum("was_sold").alias("sold"),
            F.avg("was_sold").alias("sale_rate"),
            F.avg("wait").alias("mean_wait"),
        )
    )


def approx_days_to_sale(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days from application to sale, by brand and source.

    Uses a mergeable quantile sketch with a relative rank error of at most 0.001.
    """
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    quantiles = F.percentile_approx("days", list(percentiles.values()), 1000)
    return (
        read_cleansed_leads(spark, input_dir, rules)
        .where(F.col("days").isNotNull())
        .groupBy("brand", "source")
        .agg(
            F.count("*").alias("sold_leads"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def sales_by_fee_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute conversion rate and revenue by the owner's annual fee band.

    A lead's fee is the latest parseable value from its questionnaires; ranges use the lower bound.
    fee_from is the band's lower bound, or null for leads without a fee. Cancelled sales count as
    sold but are excluded from revenue, as in `channel_funnel`.
    """
    fee = F.col("fee")
    is_paid = F.col("salesdate").isNotNull() & ~is_flag_set("cancelsale")
    latest_fees = (
        read_feed(spark, input_dir, "form")
        .withColumn("fee", extract_first_amount("mfee"))
        .groupBy("dealid")
        .agg(F.max_by(fee, F.when(fee.isNotNull(), F.col("record_id"))).alias("fee"))
    )
    fee_band = F.coalesce(
        *(F.when(fee >= min_fee, min_fee) for min_fee in reversed(FEE_BANDS))
    )
    return (
        with_sale_metrics(read_dump(spark, input_dir, "deals"))
        .join(latest_fees, "dealid", "left")
        .groupBy(fee_band.alias("fee_from"))
        .agg(
            F.count("*").alias("leads"),
            F.sum("was_sold").alias("sold"),
            F.avg("was_sold").alias("sale_rate"),
            F.sum(F.when(is_paid, F.col("revenue")).otherwise(0)).alias("revenue"),
        )
    )


def tv_advert_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate CRM matches and conversions for TV ad callers by the week of their first call.

    Callers are identified by valid phone number and joined to leads on home phone. A caller counts
    as known_before if a matching lead was created before the first call date, and as bought if
    one was sold on or after that date.
    """
    callers = (
        read_feed(spark, input_dir, "tv_call")
        .groupBy(valid_phone("phone").alias("phone"))
        .agg(
            F.to_date(F.min("submitted_at")).alias("rang_on"),
            F.count("*").alias("calls"),
        )
        .dropna()
    )
    leads_by_phone = (
        with_sale_metrics(read_dump(spark, input_dir, "deals"))
        .groupBy(valid_phone("home_phone").alias("phone"))
        .agg(
            F.lit(True).alias("in_crm"),
            F.min("datecr").alias("first_created"),
            F.max("salesdate").alias("last_sale"),
        )
    )
    return (
        callers.join(leads_by_phone, "phone", "left")
        .groupBy(F.trunc("rang_on", "week").alias("call_week"))
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("callers"),
            F.count("in_crm").alias("in_crm"),
            F.count_if(F.col("first_created") < F.col("rang_on")).alias("known_before"),
            F.count_if(F.col("last_sale") >= F.col("rang_on")).alias("bought"),
        )
    )
