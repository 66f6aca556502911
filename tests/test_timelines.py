"""Tests for writing and querying lead timelines. Personal data is synthetic."""

from datetime import date

import pytest

from leadmill.plans.graph import timelines
from leadmill.plans.graph.sql_spec import CONTACTS_SQL, LEAD_TIMELINES_SQL
from leadmill.plans.graph.timelines import lead_timelines, look_up_timelines
from tests.support.compare import (
    assert_matches_sql,
    get_physical_plan,
    rows_of,
    query_rows,
)
from tests.support.dumps import make_call
from tests.support.failures import Stopped, fail_at_commit
from tests.support.metrics import count_files_read


@pytest.fixture(scope="module")
def stored(spark, odd_dumps, loaded, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("time lines"))
    assert_matches_sql(
        lead_timelines(spark, "", loaded, output_dir), odd_dumps, LEAD_TIMELINES_SQL
    )
    return output_dir


def test_timeline_matches_hand_computed_example(spark, dumps):
    mail_campaign = {"channel": "mail", "filename": "a", "send_date": "20190105"}
    input_dir = dumps(
        deals=[
            {"dealid": 1, "datecr": "20190105", "salesdate": "20190108"},
            {"dealid": 2},
        ],
        activity=[
            make_call(4, 1, day="20190108"),
            make_call(3, 1),
            make_call(3, 1),
            make_call(5, 1, day="soon"),
        ],
        campaigns=[
            {"entry_id": n, "campaign_name": f"{n}", **mail_campaign} for n in (8, 7)
        ],
        list_recipients=[{"filename": "a", "dealid": 1}] * 2,
    )
    columns = (
        "seq",
        "event_type",
        "campaign_id",
        "dispid",
        "last_campaign_id",
        "days_since_touch",
    )
    assert rows_of(lead_timelines(spark, input_dir), *columns) == [
        (1, "created", None, None, None, None),
        (2, "touch", 7, None, None, None),
        (3, "touch", 8, None, 7, 0),
        (4, "call", None, 3, 8, 0),
        (5, "call", None, 4, 8, 3),
        (6, "sold", None, None, 8, 3),
    ]


def test_lookup_by_lead_or_date_range_prunes_files(spark, odd_dumps, stored):
    total_files = count_files_read(look_up_timelines(spark, stored))
    (dealid, *_), *_ = rows = query_rows(odd_dumps, LEAD_TIMELINES_SQL)
    lead_events = look_up_timelines(spark, stored, dealid=dealid)
    assert rows_of(lead_events) == [row for row in rows if row[0] == dealid]
    assert 0 < count_files_read(lead_events) < total_files / 2

    after, before = date(2019, 1, 2), date(2019, 1, 9)
    period_events = look_up_timelines(spark, stored, after=after, before=before)
    assert (
        rows_of(period_events) == [row for row in rows if after < row[2] < before] != []
    )
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(period_events)
    assert 0 < count_files_read(period_events) < total_files
    assert look_up_timelines(spark, stored, after=after).count() == sum(
        r[2] > after for r in rows
    )


@pytest.mark.parametrize("few_keys", [100, 1])
def test_lookup_by_email_returns_all_matching_leads(
    spark, odd_dumps, stored, monkeypatch, few_keys
):
    monkeypatch.setattr(timelines, "FEW_KEYS", few_keys)
    ((email,),) = query_rows(odd_dumps, f"SELECT mode(email) FROM ({CONTACTS_SQL})")
    matching_leads_sql = f"SELECT dealid FROM ({CONTACTS_SQL}) WHERE email = '{email}'"
    events = look_up_timelines(spark, stored, email=email.upper())
    sql = f"FROM ({LEAD_TIMELINES_SQL}) WHERE dealid IN ({matching_leads_sql})"
    assert len({row[0] for row in assert_matches_sql(events, odd_dumps, sql)}) > 1
    assert look_up_timelines(spark, stored, email="nobody@mail.example").isEmpty()


def test_failed_commit_preserves_previous_timelines(
    spark, odd_dumps, empty_dumps, stored, out
):
    with fail_at_commit("lead_timelines/commits"), pytest.raises(Stopped):
        lead_timelines(spark, empty_dumps, output_dir=stored)
    assert_matches_sql(look_up_timelines(spark, stored), odd_dumps, LEAD_TIMELINES_SQL)
    with pytest.raises(FileNotFoundError):
        look_up_timelines(spark, out)
    assert lead_timelines(spark, empty_dumps, output_dir=out).isEmpty()
