"""Streaming jobs that process incoming email send logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.contacts import valid_email
from leadmill.functions.parsing import whole_number
from leadmill.functions.text import prevent_pushdown
from leadmill.operators.responses import is_in_response_window
from leadmill.operators.sizing import get_shuffle_partitions
from leadmill.operators.skew import MAX_HOT_KEYS, find_hot_keys
from leadmill.plans.calls.log import parse_calls
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.streaming.corrections import maintain_totals, stream_version_changes
from leadmill.streaming.runner import (
    Landing,
    count_committed_batches,
    is_state_readable,
    read_join_state,
)

ENGAGEMENT_SCHEMA = (
    "email_id bigint, send_day date, sends bigint, read_sends bigint, opens bigint"
)

# Sends for each address and week are salted across `salts` join keys: this default for most
# addresses, or one per state partition for hot ones. In `settled_periods`, sales entered the state
# store before the address became hot, so sends in those periods keep the default salt count.
DEFAULT_SALT_COUNT = 4
SALT_SCHEMA = "email string, salts int, settled_periods array<bigint>"


def stream_email_engagement(
    spark: SparkSession, landing: Landing, output_dir: str
) -> DataFrame:
    """Maintain send, read and open counts per email campaign and send day.

    Only the latest version of each send is counted, even if it clears earlier values.
    """
    table = Dataset(spark, f"{output_dir}/live_email_engagement", ENGAGEMENT_SCHEMA)
    sends = landing.read(spark, "email_sends").select(
        "send_id",
        "loaded_at",
        "email_id",
        F.to_date("date_sent").alias("send_day"),
        F.col("is_read").eqNullSafe("1").cast("int").alias("read_sends"),
        F.zeroifnull(whole_number("open_count")).alias("opens"),
    )
    changes = stream_version_changes(sends, "send_id")
    maintain_totals(landing, changes, table, ("email_id", "send_day"), "sends")
    return table.read()


def stream_send_conversions(
    spark: SparkSession,
    landing: Landing,
    input_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match email sends to sales completed within the following week, appending each pair once.

    This is a stream-stream join. Sales are the smaller side, so they are enriched with the lead's
    address and replicated to every join key a matching send could have. This avoids joining the
    much larger send stream to the lead table. Both sides are deduplicated before the join, so state
    grows with input rows rather than output pairs. Either side may arrive first, so state is never
    evicted: use the RocksDB state store.

    Each query start reloads lead addresses and scans new files for hot addresses. If the output
    path needs URI escaping, that scan runs only on the first start; the results are the same.
    """
    location = f"{output_dir}/live_send_conversions"
    hot_keys = _detect_hot_addresses(spark, landing, location)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys), "email", "left").fillna(
            DEFAULT_SALT_COUNT, ["salts"]
        )

    raw_sends = landing.read(spark, "email_sends").select(
        "send_id", "date_sent", "email_address"
    )
    send_period = _to_period_index(F.to_date("sent_at"))
    uses_default_salts = F.array_contains("settled_periods", send_period)
    salt_count = F.when(uses_default_salts, DEFAULT_SALT_COUNT).otherwise(
        F.col("salts")
    )
    sends = with_salt_counts(
        raw_sends.toDF("send_id", "sent_at", "email").dropna().dropDuplicates()
    ).select(
        "send_id",
        "sent_at",
        "email",
        send_period.alias("period"),
        F.pmod(F.hash("send_id"), salt_count).alias("salt"),
    )
    leads = read_dump(spark, input_dir, "deals")
    addresses = leads.select(
        "dealid", prevent_pushdown(valid_email("email_address")).alias("email")
    )
    addresses = materialize(with_salt_counts(addresses.dropna()))
    sale_period = _to_period_index(F.col("sale_date"))
    sales = (
        parse_calls(landing.read(spark, "activity"))
        .where(
            (F.col("outcome") == rules.converting_outcome)
            & F.col("call_date").isNotNull()
        )
        .select("dealid", "dispid", F.col("call_date").alias("sale_date"))
        .dropDuplicates()
        .join(addresses, "dealid")
        .withColumn("period", F.explode(F.array(sale_period - 1, sale_period)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .drop("salts")
    )
    conversions = (
        sends.join(sales, ["email", "period", "salt"])
        .where(
            is_in_response_window(
                F.col("sale_date"), F.col("sent_at"), terms.RESPONSE_DAYS
            )
        )
        .select("dealid", "send_id", "dispid", "sent_at", "sale_date")
    )
    writer = conversions.writeStream.format("parquet").option(
        "path", f"{location}/data"
    )
    landing.run(spark, writer, f"{location}/checkpoint")
    return spark.read.schema(conversions.schema).parquet(f"{location}/data")


def _detect_hot_addresses(
    spark: SparkSession, landing: Landing, location: str
) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` hot addresses, persisted because join state is keyed by salt.

    The table's tag is the latest modification time among scanned files. An interrupted batch may
    have left state that can't be read yet, so its salts stay unchanged and detection is deferred
    to the next start.
    """
    table = Dataset(spark, f"{location}/hot_addresses", SALT_SCHEMA)
    checkpoint = f"{location}/checkpoint"
    known_keys = table.read()
    batch_count = count_committed_batches(spark, checkpoint)
    if batch_count is None or (
        batch_count and not is_state_readable(spark, checkpoint)
    ):
        return known_keys
    file_mtime = F.unix_micros("_metadata.file_modification_time").alias("written")
    sends = (
        landing.read_present(spark, "email_sends")
        .select(F.col("email_address").alias("email"), file_mtime)
        .where(
            F.col("email").isNotNull()
            & (F.col("written") > int(table.head().tag or -1))
        )
    )
    if (max_mtime := sends.agg(F.max("written")).first()[0]) is None:
        return known_keys
    if hot_keys := find_hot_keys(
        sends.join(F.broadcast(known_keys), "email", "left_anti"), "email"
    ):
        salt_count = max(
            landing.state_partitions or get_shuffle_partitions(spark),
            DEFAULT_SALT_COUNT,
        )
        top_keys = hot_keys.orderBy(F.desc("_rows"), "email").limit(
            MAX_HOT_KEYS - known_keys.count()
        )
        hot_keys = top_keys.select("email", F.lit(salt_count).alias("salts"))
        if batch_count:
            sales = read_join_state(spark, checkpoint, "right").select(
                "email", "period"
            )
            hot_key_sales = sales.join(F.broadcast(hot_keys), "email", "left_semi")
            existing_periods = hot_key_sales.groupBy("email").agg(
                F.collect_set("period").alias("settled_periods")
            )
            hot_keys = hot_keys.join(existing_periods, "email", "left")
        known_keys = known_keys.unionByName(hot_keys, allowMissingColumns=True)
    table.replace(known_keys, tag=str(max_mtime))
    return table.read()


def _to_period_index(day: Column) -> Column:
    """Bucket dates into periods so that a sale's matching sends fall in its own or the prior one."""
    return F.floor(F.unix_date(day) / terms.RESPONSE_DAYS)
