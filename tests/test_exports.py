"""Test the output files and run reports of the export jobs. All personal data is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from leadmill.plans.audiences import messaging, postal
from leadmill.plans.calls import log
from leadmill.plans.cases import durations
from leadmill.plans.leads import cleansing, feeds, identity, overview
from leadmill.plans.publishing import publish_exports
from leadmill.plans.quality.call_loads import quarantine_activity
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import SchemaMismatchError
from tests.support.compare import rows_of
from tests.support.dumps import make_call, load_timestamp
from tests.support.failures import Stopped, fail_at_commit


def read_csv_lines(location):
    """Recursively read the rows of all CSV files in a directory, as an external consumer would."""
    lines = []
    for path in sorted(Path(location).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as part_file:
            lines += csv.reader(part_file)
    return lines


@pytest.fixture
def case_dumps(dumps):
    cases = [
        (1, "3", "x|2,20180105|3,20180115", "20180101", "20180103"),
        (2, "10", "x|10,20180121", "20180101", None),
        (3, "1d", "x|2,20180105", "20180101", None),
        (4, "2", None, "20180110", None),
        (5, "2", "x", "20180110", None),
    ]
    log_entries = [
        ("admin", 1, "note", "20180110"),
        ("stage", 1, "Execution", "20180115"),
    ]
    return dumps(
        property_cases=[
            dict(
                zip(
                    ("propertyid", "status", "statusarray", "startdate", "doc_date"),
                    case,
                )
            )
            for case in cases
        ],
        case_log=[
            dict(
                zip(("log_name", "propertyid", "dispo", "log_date"), entry), entry_id=1
            )
            for entry in log_entries
        ],
        label_aliases=[
            {
                "alias_id": int(code),
                "kind": "stage",
                "raw_text": code,
                "mapped_to": stage,
            }
            for code, stage in {"2": "Welcome", "3": "Estoppel", "10": "Closed"}.items()
        ],
    )


@pytest.fixture
def audience_dumps(dumps):
    leads = [
        (1, "A@mail.example", "3", "0", "LMS-x"),
        (2, "a@mail.example", "1", "0", "LMS-x"),
        (3, "b@mail.example", "1", "0", "LMS-x"),
        (4, "b@mail.example", "1", "1", "LMS-x"),
        (5, "c@mail.example", "10", "0", "LMS-x"),
        (6, "c@mail.example", "1", "1", "DNC-x"),
        (7, "d@mail.example", "1", "0", None),
        (8, "e@mail.example", "1", "0", "LMS-x"),
    ]
    columns = ("dealid", "email_address", "status", "dnc", "lastdispo")
    return dumps(
        deals=[
            dict(zip(columns, lead), lead_group="47", datecr="20180105")
            for lead in leads
        ],
        activity=[make_call(dealid, dealid) for dealid in range(1, 8)],
    )


def test_duration_is_assigned_to_first_stage_entered_that_day(spark, case_dumps, out):
    report_df = durations.stage_days_report(
        spark, case_dumps, out, as_of=date(2018, 2, 1)
    )
    stages = ("sale_date", "doc_date", "welcome", "estoppel", "execution", "closed")
    assert rows_of(report_df, "propertyid", *stages, "since_update", "total_days") == [
        (1, 0, 2, 2, 10, 0, None, 17, 31),
        (2, 0, None, None, None, None, 20, 0, 20),
        (4, 0, None, None, None, None, None, 22, 22),
    ]
    assert read_csv_lines(f"{out}/stage_days_report")[0] == report_df.columns
    published = read_csv_lines(f"{out}/stage_days_report_dashboard")
    assert sorted((line[0], len(line)) for line in published) == [
        ("1", 23),
        ("2", 23),
        ("4", 23),
    ]


def test_report_with_schema_mismatch_is_not_published(
    spark, case_dumps, out, monkeypatch
):
    durations.stage_days_report(spark, case_dumps, out)
    published = read_csv_lines(f"{out}/stage_days_report_dashboard")
    monkeypatch.setattr("leadmill.terms.CASE_STAGES", ("Welcome", "Hold"))
    with pytest.raises(SchemaMismatchError):
        durations.stage_days_report(spark, case_dumps, out)
    assert read_csv_lines(f"{out}/stage_days_report_dashboard") == published


def test_audience_export_deduplicates_suppresses_and_reports_funnel(
    spark, audience_dumps, out
):
    log.last_agent(spark, audience_dumps, out)
    audience_df = messaging.export_audience(
        spark, audience_dumps, "EMail", out, exports_dir=out
    )
    assert rows_of(audience_df, "dealid", "email", "statuses", "agent_full") == [
        (1, "a@mail.example", "3, 1", "Taylor Taylor"),
        (5, "c@mail.example", "10", "Taylor Taylor"),
    ]
    assert "01/05/2018" in read_csv_lines(f"{out}/email_audience")[-1]
    funnel = Outputs(spark, out).last_report("email_audience")
    assert list(funnel.values())[1:] == [8, 8, 8, 6, 6, 4, 3, 3, 2]


def test_export_collects_funnel_counts_during_write(spark, odd_dumps, out, monkeypatch):
    funnel_df = messaging.audience_funnels(spark, odd_dumps).where("channel = 'sms'")
    expected = dict(funnel_df.select("step_name", "rows_left").collect())
    monkeypatch.delattr(messaging, "funnel_table")
    messaging.sms_audience(spark, odd_dumps, out)
    assert Outputs(spark, out).last_report("sms_audience") == {"run": 1, **expected}


def test_audience_raises_on_unknown_channel_or_missing_export(
    spark, audience_dumps, out
):
    with pytest.raises(ValueError, match="fax"):
        messaging.export_audience(spark, audience_dumps, "fax", out)
    with pytest.raises(FileNotFoundError):
        messaging.sms_audience(spark, audience_dumps, out, exports_dir=out)


def test_publish_uses_stable_path_and_reports_changes(spark, dumps, out):
    def publish(*dealids):
        lead = {"status": "1", "lead_group": "47", "lastdispo": "LMS-x"}
        deals = [
            {"dealid": n, "email_address": f"{n}@mail.example", **lead} for n in dealids
        ]
        folder = dumps(deals=deals, activity=[make_call(n, n) for n in dealids])
        return rows_of(
            publish_exports(spark, folder, out).where("export_name = 'email_audience'")
        )

    def read_emails(export_name):
        return sorted(
            line[1] for line in read_csv_lines(f"{out}/{export_name}") if "@" in line[1]
        )

    publish(1, 2)
    assert [row[1:] for row in publish(2, 3)] == [
        ("1@mail.example", 1, 0, "left"),
        ("2@mail.example", 1, 1, "stayed"),
        ("3@mail.example", 0, 1, "joined"),
    ]
    with fail_at_commit("email_audience/draft"), pytest.raises(Stopped):
        publish(4)
    assert read_emails("email_audience") == ["2@mail.example", "3@mail.example"]
    assert read_emails("export_changes") == ["1@mail.example", "3@mail.example"]


def test_strict_audiences_exclude_leaked_opt_outs(spark, audience_dumps, out):
    leaks_df = messaging.opt_out_leaks(spark, audience_dumps, out)
    assert rows_of(leaks_df) == [("email", "c@mail.example", 5, 1, 6)]
    outputs = Outputs(spark, out)
    assert rows_of(outputs.read("email_audience_strict"), "email") == [
        ("a@mail.example",)
    ]
    assert outputs.read("sms_audience_strict").isEmpty()


def test_postal_lists_are_disjoint(spark, odd_dumps, out):
    crm_df = postal.postal_lists(spark, odd_dumps, out)
    outputs = Outputs(spark, out)
    assert outputs.read("vendor_mail_list").join(crm_df, "dealid").isEmpty()
    row_counts = [
        outputs.last_report("crm_mail_list")[step] for step in postal.FUNNEL_STEPS
    ]
    assert (
        row_counts == sorted(row_counts, reverse=True)
        and row_counts[-1] == crm_df.count() > 0
    )


def test_lead_mart_is_copied_to_shared_location(spark, odd_dumps, out, tmp_path):
    mart_df = cleansing.lead_mart(
        spark, odd_dumps, out, shared_dir=str(tmp_path / "shared")
    )
    assert rows_of(
        Outputs(spark, str(tmp_path / "shared")).read("lead_mart")
    ) == rows_of(mart_df)


def test_tv_leads_are_exported_in_full_and_deduplicated_by_phone(spark, dumps, out):
    phones = {
        1: "020-555-0143",
        2: "(020) 555 0143",
        3: "+1 020 555 0143",
        4: "withheld",
    }
    folder = dumps(
        deals=[
            {"dealid": dealid, "home_phone": phone} for dealid, phone in phones.items()
        ],
        inbound_records=[
            {"record_id": n, "feed": "tv_call", "phone": phones[n]} for n in (1, 4)
        ],
    )
    feeds.tv_call_leads(spark, folder, out)
    deduplicated_df = Outputs(spark, out).read("tv_call_leads_by_phone")
    assert rows_of(Outputs(spark, out).read("tv_call_leads"), "dealid") == [(1,), (2,)]
    assert rows_of(deduplicated_df, "dealid") == [(1,)]
    assert deduplicated_df.columns == read_dump(spark, folder, "deals").columns


def test_incident_contacts_report_distinct_email_count(spark, odd_dumps, out):
    emails = set(rows_of(feeds.incident_contacts(spark, odd_dumps, out), "email"))
    assert Outputs(spark, out).last_report("incident_contacts")[
        "matched_emails"
    ] == len(emails)


def test_accepted_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, odd_dumps, out
):
    quarantine_activity(spark, odd_dumps, out)
    quarantined_df = quarantine_activity(spark, odd_dumps, out)
    activity_df = read_dump(spark, odd_dumps, "activity")
    checked_dataset = Dataset.open(spark, f"{out}/checked_activity")
    assert rows_of(checked_dataset.read(), *activity_df.columns) == rows_of(activity_df)
    assert (
        checked_dataset.read(["accepted"]).count() + quarantined_df.count()
        == activity_df.count()
    )


def test_shared_contact_links_leads_up_to_placeholder_threshold(spark, dumps, out):
    emails = ["home@mail.example"] * 25 + ["none@mail.example"] * 26
    folder = dumps(
        deals=[{"dealid": n, "email_address": email} for n, email in enumerate(emails)]
    )
    merged_df = identity.merged_lead_records(spark, folder, out)
    assert rows_of(merged_df, "cluster_id", "leads") == [
        (0, 25),
        *((n, 1) for n in range(25, 51)),
    ]
    assert Outputs(spark, out).read("lead_cluster_map").count() == 51


def test_email_touch_counts_avoid_join_explosion_on_shared_address(spark, dumps):
    # Joining every lead to every send would produce ten billion rows.
    shared_email = {"email_address": "none@mail.example"}
    ids = range(100_000)
    folder = dumps(
        deals=[{"dealid": n, **shared_email} for n in ids],
        email_sends=[
            {
                "send_id": n,
                "email_id": 1,
                "loaded_at": load_timestamp(0),
                **shared_email,
            }
            for n in ids
        ],
        campaigns=[{"entry_id": 1, "channel": "email", "email_id": 1}],
    )
    touch_counts_df = (
        overview.lead_overview(spark, folder).groupBy("email_touches").count()
    )
    assert rows_of(touch_counts_df) == [(len(ids), len(ids))]
