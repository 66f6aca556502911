"""Test ingestion of raw CRM dumps. All personal data is synthetic."""

import csv
import json
from pathlib import Path

import pytest

from leadmill.plans import ingestion
from leadmill.plans.leads.cleansing import lead_mart
from leadmill.sources.csv_records import MalformedRecordsError
from leadmill.sources.dumps import read_dump
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import DUMP_SCHEMAS, SchemaMismatchError
from tests.support.compare import rows_of
from tests.support.dumps import make_call, load_timestamp, write_rows

LEAD = {
    "dealid": 1,
    "client_name": 'René "R"\nLee',
    "email_address": "R@mail.example",
    "lead_source": "Facebook ad",
    "date_asap": "20180231",
    "datecr": "20180105.0",
}
ROWS = {
    "deals": [LEAD],
    "activity": [make_call(1, 1), make_call(1, 1)],
    "agents": [],
    "property_cases": [{"propertyid": 7, "client": "匿名 NA", "status": "NA"}],
    "admin_log": [
        {"entry_id": 1, "propertyid": 7, "dispo": "Hold", "log_date": "20180101"}
    ],
    "stage_log": [
        {"entry_id": 1, "propertyid": 7, "dispo": "Welcome", "log_date": "20180102"}
    ],
}


@pytest.fixture
def dump_dir(tmp_path):
    for name, dump in ingestion.default_crm_dumps(str(tmp_path)).items():
        column_defs = DUMP_SCHEMAS.get(name, DUMP_SCHEMAS["case_log"]).split(",")[::-1]
        columns = dump.positions or [
            c.split()[0] for c in column_defs if "log_name" not in c
        ]
        with open(dump.location, "w", newline="", encoding=dump.encoding) as file:
            writer = csv.writer(file)
            writer.writerow(
                "abcde" if dump.positions else map(dump.headers.get, columns, columns)
            )
            writer.writerows(map(row.get, columns) for row in ROWS[name])
    return tmp_path


def test_ingested_tables_are_readable_by_downstream_jobs(spark, dump_dir, dumps, out):
    report_df = ingestion.ingest_crm_dumps(spark, str(dump_dir), out)
    write_rows(f"{out}/label_aliases.parquet", "label_aliases", [])
    reference_dir = dumps(deals=[LEAD], activity=ROWS["activity"])
    assert rows_of(lead_mart(spark, out)) == rows_of(lead_mart(spark, reference_dir))
    actual, expected = (
        rows_of(read_dump(spark, folder, "activity")) for folder in (out, reference_dir)
    )
    assert actual == expected
    assert rows_of(read_dump(spark, out, "case_log")) == [
        (1, "admin", 7, "Hold", "20180101", None),
        (1, "stage", 7, "Welcome", "20180102", None),
    ]
    assert set(rows_of(report_df)) >= {
        ("deals", "client_name", 1, 0, 12, 1, None),
        ("deals", "date_asap", 1, 0, 8, 0, 1),
        ("activity", "loaded_at", 2, 0, None, None, None),
        ("agents", "fname", 0, 0, 0, 0, None),
        ("property_cases", "client", 1, 0, 5, 2, None),
        ("property_cases", "status", 1, 1, 0, 0, None),
        ("stage_log", "log_date", 1, 0, 8, 0, 0),
    }


def test_strict_ingestion_writes_nothing_on_invalid_date(spark, dump_dir, out):
    with pytest.raises(ingestion.InvalidDatesError, match="date_asap"):
        ingestion.ingest_crm_dumps(spark, str(dump_dir), out, strict=True)
    with pytest.raises(FileNotFoundError):
        read_dump(spark, out, "agents")


def test_unexpected_headers_raise_unless_mapped_in_layout_file(spark, dump_dir, out):
    (dump_dir / "agents.csv").write_text(
        "userid,First.Name,lname\n1,Åsa,\n", encoding="utf-8"
    )
    with pytest.raises(SchemaMismatchError, match="fname"):
        ingestion.ingest_crm_dumps(spark, str(dump_dir), out)
    layout = {"agents": {"encoding": "UTF-8", "headers": {"fname": "First.Name"}}}
    (dump_dir / "layout.json").write_text(json.dumps(layout))
    ingestion.ingest_crm_dumps(spark, str(dump_dir), out, str(dump_dir / "layout.json"))
    assert rows_of(read_dump(spark, out, "agents")) == [(1, "Åsa", None)]


def test_malformed_records_are_quarantined_or_raise_in_strict_mode(
    spark, dump_dir, out
):
    (dump_dir / "agents.csv").write_text(
        "userid,fname,lname\n1,Al\n2,Bo,Yu\n3,Cy,Ma,x\n"
    )
    with pytest.raises(MalformedRecordsError, match="agents.csv"):
        ingestion.ingest_crm_dumps(spark, str(dump_dir), out, strict=True)
    ingestion.ingest_crm_dumps(spark, str(dump_dir), out)
    assert rows_of(read_dump(spark, out, "agents")) == [(2, "Bo", "Yu")]
    rejected_df = Outputs(spark, out).read("rejected_records")
    assert rows_of(rejected_df, "dump_name", "verdict", "raw_text") == [
        ("agents", "too_few", "1,Al"),
        ("agents", "too_many", "3,Cy,Ma,x"),
    ]


def test_salvage_call_dump_classifies_every_record_and_overwrites_on_rerun(
    spark, tmp_path, out
):
    dump_path = tmp_path / "calls + notes.csv"
    outputs = Outputs(spark, out)
    header = "dispid,dealid,userid,dispo,dispo_date,time_est,description,loaded_at\n"
    valid_record = '1,7,,LMS-x,20190105,NA,"匿名, ""b""\n2,8",2019-02-01 02:00:00\n'
    dump_path.write_text(
        f'{header}{valid_record}{valid_record}2,"a,\nb"\n3,,,,,,,\n4,,,,,,,,\njunk\n',
        "utf-8",
    )
    with pytest.raises(MalformedRecordsError):
        ingestion.salvage_call_dump(spark, str(dump_path), out, "UTF-8", strict=True)
    assert not Path(out, "activity.parquet").exists()

    records_df = ingestion.salvage_call_dump(spark, str(dump_path), out, "UTF-8")
    assert rows_of(records_df, "dispid", "verdict", "description") == [
        (None, "too_few", None),
        *[(1, "accepted", '匿名, "b"\n2,8')] * 2,
        (2, "too_few", None),
        (3, "accepted", None),
        (4, "too_many", None),
    ]
    assert rows_of(
        outputs.read("activity_rejected"), "file_name", "fields", "raw_text"
    ) == [
        (dump_path.name, 1, "junk"),
        (dump_path.name, 2, '2,"a,\nb"'),
        (dump_path.name, 9, "4,,,,,,,,"),
    ]
    expected_counts = {
        "run": 1,
        "records": 6,
        "accepted": 3,
        "too_few": 2,
        "too_many": 1,
    }
    assert outputs.last_report("salvage_call_dump") == expected_counts

    dump_path.write_text(header + valid_record, "utf-8")
    ingestion.salvage_call_dump(spark, str(dump_path), out, "UTF-8", strict=True)
    assert rows_of(read_dump(spark, out, "activity"), "dealid", "loaded_at") == [
        (7, load_timestamp(0))
    ]
    assert outputs.read("activity_rejected").isEmpty()
