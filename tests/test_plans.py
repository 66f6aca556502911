"""Tests for the placement of expensive operators in the physical plans of selected jobs."""

from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from leadmill.functions import channels
from leadmill.plans.cases.durations import transfer_stage_days_report
from leadmill.plans.graph.access import DumpGraph
from leadmill.plans.graph.campaigns import campaign_conversions
from leadmill.plans.graph.compliance import touches_after_opt_out
from leadmill.plans.leads.cleansing import lead_mart
from tests.support.compare import get_physical_plan
from tests.support.plans import (
    capture_plans,
    find_slow_operators,
    find_ancestor_operators,
    watching_writes,
)


def test_detects_python_udf_in_export_plan(spark, odd_dumps, monkeypatch):
    monkeypatch.setattr(channels, "tracking_tag", F.udf(str, "string", useArrow=False))
    with watching_writes():
        _, plans = capture_plans(lead_mart, spark, odd_dumps)
    assert find_slow_operators(plans) == ["BatchEvalPython"]


def test_no_sort_or_aggregation_after_email_fan_out_join(spark, odd_dumps):
    plan = get_physical_plan(DumpGraph(spark, odd_dumps).touches(channels=["email"]))
    ancestors = find_ancestor_operators(plan, "Join [email#")
    assert all(op.startswith(("Project", "AdaptiveSparkPlan")) for op in ancestors)


@pytest.mark.parametrize(
    ("job", "scanned_column"),
    [
        (campaign_conversions, "send_id#"),
        (touches_after_opt_out, "send_id#"),
        (transfer_stage_days_report, "log_name#"),
    ],
)
def test_large_log_is_filtered_by_semi_join_before_shuffle(
    spark, odd_dumps, job, scanned_column
):
    with watching_writes():
        _, plans = capture_plans(job, spark, odd_dumps)
    (plan,) = [plan for plan in plans if scanned_column in plan]
    ancestors = find_ancestor_operators(plan, "FileScan", scanned_column)
    assert any(
        "LeftSemi" in op
        for op in takewhile(lambda node: "Exchange" not in node, ancestors)
    )
