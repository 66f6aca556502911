"""Tests for reading dumps and writing outputs atomically. Edge-case strings are synthetic."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.plans.leads.cleansing import ingest_lead_dump
from leadmill.plans.quality.audits import recipient_file_audit
from leadmill.sources import files
from leadmill.sources.csv_records import MalformedRecordsError
from leadmill.sources.datasets import Dataset
from leadmill.sources.dumps import read_dump, read_recipients
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import SchemaMismatchError
from tests.support.compare import rows_of
from tests.support.settings import configured

EDGE_CASE_TEXTS = st.text('a ,"\\\r\n\t#\0é🌴﻿', max_size=6)


def test_csv_dump_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    content = (
        'lname,extra,userid,fname\r\n" O""Ré, \\",x,7.0,"two\nlines"\r\nNA,,n/a,""\r\n'
    )
    (tmp_path / "agents.csv").write_bytes(content.encode("latin-1"))
    agents = read_dump(spark, str(tmp_path), "agents")
    assert rows_of(agents) == [(None, None, None), (7, "two\nlines", ' O"Ré, \\')]


def test_ingestion_accepts_custom_encoding_and_null_markers(spark, tmp_path, out):
    header = (
        "sold_mt,sold_tr,dealid,status,client_name,email_address,home_phone,street_address,city,"
        "zip_code,utm_content,datecr,salesdate"
    )
    (tmp_path / "leads.csv").write_text(
        f"{header}\n-,2,1,05,匿名,NA,-,,x,01234,,20180105.0,0\n"
    )
    leads = ingest_lead_dump(
        spark, str(tmp_path / "leads.csv"), out, "UTF-8", missing=["-"]
    )
    assert rows_of(leads) == [
        (
            1,
            "05",
            "匿名",
            "NA",
            None,
            None,
            "x",
            "01234",
            None,
            date(2018, 1, 5),
            None,
            2,
            None,
        )
    ]


def test_read_dump_raises_on_missing_file_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_dump(spark, str(tmp_path), "agents")
    (tmp_path / "agents.csv").write_text("userid,fname\n1,Al\n")
    with pytest.raises(SchemaMismatchError, match="lname"):
        read_dump(spark, str(tmp_path), "agents")
    numeric_zip = spark.sql("SELECT 1L row_no, 1234 zip, 'Ash' county")
    numeric_zip.write.parquet(f"{tmp_path}/zip_county.parquet")
    with pytest.raises(SchemaMismatchError, match="zip"):
        read_dump(spark, str(tmp_path), "zip_county")


def test_parquet_integers_are_widened_and_extra_columns_ignored(spark, tmp_path):
    source_df = spark.sql("SELECT 'Yu' lname, 1 userid, 'Al' fname, 0 extra")
    source_df.write.parquet(f"{tmp_path}/agents.parquet")
    agents = read_dump(spark, str(tmp_path), "agents")
    assert agents.dtypes == [
        ("userid", "bigint"),
        ("fname", "string"),
        ("lname", "string"),
    ]


def test_reads_only_recipient_files_listed_in_manifest(spark, tmp_path):
    recipients_dir = tmp_path / "recipients"
    recipients_dir.mkdir()
    (recipients_dir / "list [1]+b 5%.csv").write_text("dealid\n1\n2.0\nx\n")
    (recipients_dir / "stray.csv").write_text("another,layout\n")
    filenames = [
        ("list [1]+b 5%.csv",),
        ("never.csv",),
        (None,),
        ("",),
        ("../recipients",),
    ]
    recipients = read_recipients(
        spark, str(tmp_path), spark.createDataFrame(filenames, "filename string")
    )
    assert rows_of(recipients) == [
        ("list [1]+b 5%.csv", dealid) for dealid in (None, 1, 2)
    ]


def test_recipient_files_support_mixed_schemas_and_multiline_fields(spark, tmp_path):
    recipients_dir = tmp_path / "recipients"
    recipients_dir.mkdir()
    postal_records = "".join(f'"Flat 2,\n{n + 500}",{n}\r\n' for n in range(40))
    (recipients_dir / "post.csv").write_text(f'street,"dealid"\r\n{postal_records}')
    (recipients_dir / "sms.csv").write_text("\ufeffdealid,phone,name\n7,,Al\n")
    (recipients_dir / "sms.csv.gz").write_bytes(
        gzip.compress(b"dealid,phone,name\n8,,Bo\n")
    )
    (recipients_dir / "nobody.csv").write_text("dealid\n")
    (recipients_dir / "empty.csv").touch()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        rows = rows_of(read_recipients(spark, str(tmp_path)))
    expected_postal_rows = [("post.csv", n) for n in range(40)]
    assert sorted(rows) == [*expected_postal_rows, ("sms.csv", 7), ("sms.csv.gz", 8)]
    missing_file_manifest = spark.createDataFrame([("never.csv",)], "filename string")
    assert read_recipients(spark, str(tmp_path), missing_file_manifest).count() == 0
    (recipients_dir / "another.csv").write_text("phone\n1\n")
    with pytest.raises(SchemaMismatchError, match="another.csv"):
        read_recipients(spark, str(tmp_path))


def test_malformed_recipient_records_fail_load_and_are_counted_in_audit(spark, dumps):
    input_dir = dumps(deals=[{"dealid": 1}, {"dealid": 12}])
    Path(input_dir, "recipients").mkdir()
    Path(input_dir, "recipients", "post.csv").write_text(
        "street,dealid\nElm,1\nFlat,12,2\nAsh\n"
    )
    with pytest.raises(MalformedRecordsError, match="post.csv"):
        read_recipients(spark, input_dir)
    audit = recipient_file_audit(spark, input_dir)
    assert rows_of(audit, "line_count", "blank_lines", "recipients") == [(3, 2, 1)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | EDGE_CASE_TEXTS, min_size=200, max_size=200))
def test_export_round_trip_is_lossless(spark, texts):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    rows = [
        (text, index, timestamp, date(1500, 1, 1), text)
        for index, text in enumerate(texts)
    ]
    rows.append(("\uffff", -1, timestamp, None, "\uffff"))
    df = spark.createDataFrame(
        rows, "a string, n int, at timestamp_ntz, day date, z string"
    )
    assert rows_of(Outputs(spark).export("texts", df)) == rows_of(df)


def test_export_interrupted_between_renames_is_recovered_by_next_run(
    spark, out, monkeypatch
):
    outputs = Outputs(spark, out)
    original_move = files.move
    outputs.export("numbers", spark.range(1))

    def skip_final_rename(spark, source, target):
        if target != outputs.path("numbers"):
            original_move(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", skip_final_rename)
        assert outputs.export("numbers", spark.range(2)).count() == 2
    with pytest.raises(Exception, match="lost"):
        outputs.export(
            "numbers", spark.range(9).selectExpr("if(id < 8, id, raise_error('lost'))")
        )
    assert spark.read.csv(outputs.path("numbers"), header=True).count() == 2


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).export("numbers", spark.range(1))


def test_failed_write_preserves_previous_version(spark, out):
    table = Dataset(spark, out, "id bigint")
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr("if(id < 99, id, raise_error('lost'))")
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("id"))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "columns", ["1L AS a", "'x' AS b, 1L AS a", "1 AS a, 'x' AS b"]
)
def test_rejects_mismatched_column_names_order_or_types(spark, out, columns):
    table = Dataset(spark, out, "a bigint, b string")
    with pytest.raises(SchemaMismatchError):
        table.replace(spark.sql(f"SELECT {columns}"))
    assert not table.exists()


def test_reader_keeps_its_snapshot_and_superseded_files_are_listed(spark, out):
    table = Dataset(spark, out, "id bigint")
    table.replace(spark.range(2))
    snapshot = table.read()
    old_files = table.head().files
    table.replace(spark.range(5, 6))
    assert (rows_of(snapshot), rows_of(Dataset.open(spark, out).read())) == (
        [(0,), (1,)],
        [(5,)],
    )
    assert table.superseded_files() == old_files


def test_revise_rewrites_only_affected_files(spark, out):
    table = Dataset(spark, out, "id bigint")
    table.append(spark.range(0, 3, numPartitions=1))
    unaffected_files = table.head().files
    table.append(spark.range(3, 6, numPartitions=1))
    table.revise(
        lambda df: df.where("id = 4"), lambda df: df.selectExpr("id * 10 AS id")
    )
    assert rows_of(table.read()) == [(0,), (1,), (2,), (30,), (40,), (50,)]
    assert set(unaffected_files) < set(table.head().files)


def test_new_commits_are_found_without_listing_commit_history(spark, out, monkeypatch):
    reader, writer = (Dataset(spark, out, "id bigint") for _ in range(2))
    assert not reader.exists() and not writer.exists()
    monkeypatch.delattr(files, "last_match")
    writer.append(spark.range(1))
    writer.append(spark.range(1, 2))
    assert reader.head().number == 2 and rows_of(reader.read()) == [(0,), (1,)]


def test_concurrent_write_conflict_rejects_later_commit(spark, out):
    table = Dataset(spark, out, "id bigint")

    def simulate_concurrent_append(df):
        table.append(spark.range(1))
        return df

    with pytest.raises(FileExistsError):
        table.revise(lambda df: df, simulate_concurrent_append)
    assert rows_of(table.read()) == [(0,)]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = files.scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(checkpoint_dir)


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    before = files.scratch_folder(spark, "test")
    with files.scratch_scope():
        inside = files.scratch_folder(spark, "test")
    after = files.scratch_folder(spark, "test")
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_compaction_preserves_rows_partitions_and_tag(spark, out):
    table = Dataset(spark, out, "id bigint, kind string", partition_by="kind")
    df = spark.range(8, numPartitions=8).selectExpr(
        "id", "if(id < 3, 'a', 'b') AS kind"
    )
    table.replace(df, tag="x")
    Dataset.open(spark, out).compact(["id"])
    assert (len(table.head().files), table.head().tag, table.read().count()) == (
        2,
        "x",
        8,
    )
    assert rows_of(table.read(["a"]), "id") == [(0,), (1,), (2,)]
