"""Tests that incrementally refreshing attribution for changed leads matches a full recompute."""

from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from leadmill.plans.attribution import changes
from leadmill.plans.attribution.changes import find_affected_leads, attribution_changes
from leadmill.plans.attribution.positional import (
    attribute,
    attribution_table,
    refresh_attribution,
)
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.tables import TOUCH_SCHEMA
from leadmill.rules import DEFAULT_RULES
from leadmill.sources import files
from leadmill.sources.schemas import pad_to_schema
from tests.support.compare import assert_same_rows, rows_of
from tests.support.dumps import load_timestamp
from tests.support.failures import Stopped, fail_at_commit

SEND_SCHEMA = """send_id long, dealid long, campaign_id long, sent_at timestamp_ntz,
    loaded_at timestamp_ntz, channel string"""


def upsert_sends(graph, load_number, *sends):
    """Upsert email touches given as (send_id, dealid, campaign_id, day in January or None)."""
    rows = [
        (*ids, day and datetime(2019, 1, day), load_timestamp(load_number), "email")
        for *ids, day in sends
    ]
    touches = graph.spark.createDataFrame(rows, SEND_SCHEMA)
    graph.upsert_email_touches(pad_to_schema(touches, TOUCH_SCHEMA))


@pytest.fixture
def weighed(spark, out):
    graph = StoredGraph(spark, out)
    upsert_sends(
        graph, 0, (1, 1, 7, 1), (2, 1, 8, 2), (3, 2, 7, 1), (4, 3, 7, 1), (5, 4, 8, 3)
    )
    refresh_attribution(spark, out)
    return graph


def assert_matches_full_recompute(graph, rules=DEFAULT_RULES):
    expected = attribute(graph.touches(), rules=rules)
    assert_same_rows(rows_of(attribution_table(graph).read()), rows_of(expected))


def test_recomputes_only_leads_whose_dated_touches_changed(spark, weighed, either_size):
    # Lead 1: send date changed; 2: only date nulled; 3: duplicate touch; 4, 5: no relevant change.
    upsert_sends(
        weighed,
        1,
        (1, 1, 7, 9),
        (3, 2, 7, None),
        (6, 3, 7, 1),
        (5, 4, 8, 3),
        (7, 5, 8, None),
    )
    with mock.patch.object(changes, "attribute", wraps=attribute) as attribute_spy:
        change_log = attribution_changes(spark, weighed.location)
    assert set(rows_of(attribute_spy.call_args.args[0], "dealid")) == {(1,), (2,), (3,)}
    assert rows_of(change_log.where("model = 'lastTouch'").drop("model")) == [
        (1, 1, 7, 0.0, 1.0),
        (1, 1, 8, 1.0, 0.0),
        (1, 2, 7, 1.0, 0.0),
        (1, 3, 7, 1.0, 1.0),
    ]
    assert_matches_full_recompute(weighed)
    with fail_at_commit("commits"):
        assert rows_of(attribution_changes(spark, weighed.location)) == rows_of(
            change_log
        )


def test_retry_of_failed_refresh_reuses_refresh_number(spark, weighed):
    def refresh_and_get_changes():
        return set(
            rows_of(
                attribution_changes(spark, weighed.location), "refresh_no", "dealid"
            )
        )

    upsert_sends(weighed, 1, (6, 1, 7, 5))
    with fail_at_commit("attributions/commits"), pytest.raises(Stopped):
        refresh_and_get_changes()
    upsert_sends(weighed, 2, (6, 1, 7, None), (7, 2, 8, 5))
    assert refresh_and_get_changes() == {(1, 2)}
    upsert_sends(weighed, 3, (8, 9, 8, 5))
    assert refresh_and_get_changes() == {(1, 2), (2, 9)}
    assert_matches_full_recompute(weighed)


def test_change_detection_skips_unchanged_files_and_handles_missing_files(
    spark, weighed, monkeypatch
):
    old_files = set(weighed.touches().inputFiles())
    upsert_sends(weighed, 1, (100, 2, 8, 4))
    assert not old_files & set(find_affected_leads(weighed).inputFiles())
    upsert_sends(weighed, 2, (4, 3, 7, 2))
    monkeypatch.setattr(files, "exists", lambda _, path: False)
    assert rows_of(find_affected_leads(StoredGraph(spark, weighed.location))) == [
        (2,),
        (3,),
    ]


def test_changing_decay_rate_recomputes_every_lead(spark, weighed):
    rules = replace(DEFAULT_RULES, decay_rate=0.1)
    change_log = attribution_changes(spark, weighed.location, rules)
    assert change_log.select("dealid").distinct().count() == 4
    assert_matches_full_recompute(weighed, rules)


def test_deleting_campaign_removes_its_attribution(spark, graph):
    attribution_changes(spark, graph.location)
    graph.delete_campaign("Nov Certificate")
    latest_changes = attribution_changes(spark, graph.location).where("refresh_no = 2")
    assert not latest_changes.where("new_weight = 0").isEmpty()
    assert_matches_full_recompute(graph)
