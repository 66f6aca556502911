"""Check response lags and message fatigue against hand-computed results."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leadmill.plans.graph import tables
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.pacing import message_fatigue, response_lags
from leadmill.rules import DEFAULT_RULES
from leadmill.sources.files import materialize
from leadmill.sources.schemas import pad_to_schema
from leadmill.terms import COMPLETED_SALE as SALE
from tests.support.compare import assert_same_rows, rows_of
from tests.support.settings import configured

OPT_OUT = "dnc-do not call"

# MESSAGES: (dealid, channel, day of January, hour). CALLS: (dealid, outcome, day). Day 0 is null.
MESSAGES = [
    (1, "sms", 1, 0),
    (1, "email", 1, 9),
    (1, "mail", 8, 0),
    (1, "sms", 0, 0),
    (2, "email", 1, 9),
    (2, "email", 7, 9),
    (2, "email", 7, 9),
    (2, "sms", 9, 0),
    (2, "sms", 20, 0),
]
CALLS = [
    (1, SALE, 8),
    (1, SALE, 8),
    (1, SALE, 0),
    (2, SALE, 9),
    (2, OPT_OUT, 9),
    (3, SALE, 5),
]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    graph = StoredGraph(spark, str(tmp_path_factory.mktemp("graph")))
    touches = [
        (
            dealid,
            tables.CHANNELS.index(channel),
            channel,
            datetime(2019, 1, day, hour) if day else None,
        )
        for dealid, channel, day, hour in MESSAGES
    ]
    calls = [
        (dealid, outcome, dispid, date(2019, 1, day) if day else None)
        for dispid, (dealid, outcome, day) in enumerate(CALLS)
    ]
    rows_by_table = {
        graph.contact_table: [(1,), (2,), (3,)],
        graph.touch_table: touches,
        graph.call_edge_table: calls,
    }
    for table, rows in rows_by_table.items():
        partial_df = spark.createDataFrame(rows, table.schema[: len(rows[0])])
        table.replace(pad_to_schema(partial_df, table.schema.toDDL()))
    return graph.location


def test_sale_is_attributed_to_latest_message_before_sale_date(spark, history):
    expected = [(None, None, 1, 1.0), ("email", 2, 1, 1 / 3), ("email", 7, 2, 1.0)]
    assert_same_rows(rows_of(response_lags(spark, "", history)), expected)


def test_response_lags_use_configured_converting_outcome(spark, history):
    rules = replace(DEFAULT_RULES, converting_outcome=OPT_OUT)
    assert rows_of(response_lags(spark, "", history, rules)) == [("email", 2, 1, 1.0)]


def test_message_fatigue_counts_send_days_until_opt_out(spark, history):
    expected = [(1, 2, 0, 0.0, 0, 0.0), (2, 1, 0, 0.0, 1, 1.0), (3, 1, 1, 1.0, 1, 1.0)]
    assert rows_of(message_fatigue(spark, "", history)) == expected


def test_message_fatigue_windows_are_configurable_and_must_be_positive(spark, history):
    fatigue_df = message_fatigue(spark, "", history, window_days=8, within_days=8)
    counts = rows_of(
        fatigue_df, "recent_messages", "send_days", "opted_out", "converted"
    )
    assert counts == [(1, 1, 1, 1), (2, 1, 0, 1), (3, 2, 1, 1)]
    with pytest.raises(ValueError, match="at least 1"):
        message_fatigue(spark, "", history, within_days=0)


@pytest.mark.parametrize("repeats", [10, 300_000], ids=["even", "hot_lead"])
def test_recipients_per_partition_are_bounded_regardless_of_compression(spark, repeats):
    lists_df = spark.range(4).selectExpr(
        "'sms' AS channel",
        "string(id) AS campaign_name",
        "string(id) AS filename",
        "timestamp_ntz'2019-01-01' AS sent_at",
        "string(null) AS list_group",
    )
    campaigns_df = lists_df.selectExpr(
        "channel", "campaign_name", "bigint(filename) AS campaign_id"
    )
    recipients_df = spark.range(800_000 + repeats).selectExpr(
        "string(id % 4) AS filename",
        "xxhash64(if(id < 800000, id div 4, 0L)) AS dealid",
    )
    contacts_df = spark.range(190_000).selectExpr("xxhash64(id) AS dealid")
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        touches_df = tables.build_list_touches(
            lists_df, materialize(recipients_df), campaigns_df, contacts_df
        )
        partition_sizes = [
            size
            for _, size in touches_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4 * 190_000 and max(partition_sizes) <= 250_000


@pytest.mark.parametrize("report", [response_lags, message_fatigue])
def test_reports_return_no_rows_for_empty_dumps(spark, empty_dumps, report):
    assert report(spark, empty_dumps).isEmpty()
