"""Tests for parallel parsing of a CSV file against Python's csv. Malformed input is synthetic."""

import csv
import io
import random

import pytest

from leadmill.sources import csv_records
from leadmill.sources.csv_records import MalformedRecordsError, read_records
from leadmill.sources.dumps import read_dump
from leadmill.sources.schemas import SchemaMismatchError
from tests.support.compare import sort_rows, rows_of
from tests.support.settings import configured

BLOCK_BYTES = "spark.sql.files.maxPartitionBytes"


def make_edge_case_csv(seed, letters, line_end):
    """Generate CSV with embedded quotes, commas and newlines, a multi-block field and malformed rows."""
    rng, content = random.Random(seed), io.StringIO()
    writer = csv.writer(content, lineterminator=line_end)
    writer.writerow(["id", "note, long", "last"])
    for row_id in range(250):
        num_fields = rng.choice([2] * 8 + [1, 3])
        alphabet = [*letters, *' ,""\n\n\\#', "\r\n"]
        fields = [
            "".join(rng.choices(alphabet, k=rng.randrange(12)))
            for _ in range(num_fields)
        ]
        writer.writerow([row_id, *fields])
        if row_id == 100:
            writer.writerow([-1, "1,looks like,a record\n" * 120, ""])
        if row_id % 40 == 0:
            content.write(f'{line_end}-2,a 5" nail,stray{line_end}')
    return content.getvalue().removesuffix(line_end)


def assert_matches_python_csv(records, content):
    header, *rows = filter(None, csv.reader(io.StringIO(content, newline="")))
    accepted = [
        [field or None for field in row] for row in rows if len(row) == len(header)
    ]
    rejected = [
        (row[0], len(row), "too_few" if len(row) < len(header) else "too_many")
        for row in rows
        if len(row) != len(header)
    ]
    assert records.accepted.columns == header
    assert rows_of(records.accepted) == sort_rows(accepted)
    assert rows_of(records.rejected, "first_field", "fields", "verdict") == sort_rows(
        rejected
    )
    assert all(
        f"\n{raw}" in content for (raw,) in rows_of(records.rejected, "raw_text")
    )


@pytest.mark.parametrize(
    ("encoding", "letters", "line_end", "block_bytes"),
    [
        ("latin-1", "aé\x85ÿ", "\r\n", 331),
        ("utf-8", "aé匿🌴", "\n", 499),
        ("utf-8", "a", "\n", 10**6),
    ],
)
def test_parsed_rows_are_independent_of_split_boundaries(
    spark, tmp_path, encoding, letters, line_end, block_bytes
):
    content = make_edge_case_csv(block_bytes, letters, line_end)
    dump_path = tmp_path / "dump.csv"
    dump_path.write_bytes(content.encode(encoding))
    settings = {
        BLOCK_BYTES: block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, settings):
        records = read_records(spark, str(dump_path), encoding)
    assert_matches_python_csv(records, content)
    # Each task that parses a block writes its own output file.
    assert len(records.accepted.inputFiles()) >= dump_path.stat().st_size // block_bytes


def test_handles_split_boundaries_changing_between_passes(spark, tmp_path, monkeypatch):
    content = make_edge_case_csv(0, "a", "\n")
    materialize = csv_records.materialize

    def materialize_and_resize_splits(df):
        materialized = materialize(df)
        spark.conf.set(BLOCK_BYTES, 2400)
        return materialized

    monkeypatch.setattr(csv_records, "materialize", materialize_and_resize_splits)
    (tmp_path / "dump.csv").write_bytes(content.encode())
    with configured(spark, {BLOCK_BYTES: 1200}):
        records = read_records(spark, str(tmp_path / "dump.csv"), "UTF-8")
    assert_matches_python_csv(records, content)


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD", 2000)
    (tmp_path / "dump.csv").write_text('a,b\n1,"never closed\n' + "2,x\n" * 1000)
    with configured(spark, {BLOCK_BYTES: 1000}), pytest.raises(
        MalformedRecordsError, match="byte 0"
    ):
        read_records(spark, str(tmp_path / "dump.csv"), "UTF-8")


def test_accepts_empty_bom_and_truncated_files_but_rejects_header_mismatch(
    spark, tmp_path
):
    parts = [b"\xef\xbb\xbfa,b\n1,\xff\n", b'"a",b\r\n', b"", b'a,b\n2,"cut\noff']
    for index, content in enumerate(parts):
        (tmp_path / f"{index}.csv").write_bytes(content)
    accepted = read_records(spark, str(tmp_path), "UTF-8").accepted
    assert rows_of(accepted, "a", "b") == [("1", "�"), ("2", "cut\noff")]
    (tmp_path / "other.csv").write_text("b,a\n")
    with pytest.raises(SchemaMismatchError, match="other.csv"):
        read_records(spark, str(tmp_path), "UTF-8")
    with pytest.raises(ValueError, match="UTF-16"):
        read_records(spark, str(tmp_path), "UTF-16")


def test_read_dump_raises_on_malformed_records(spark, tmp_path):
    (tmp_path / "agents.csv").write_text("userid,fname,lname\n")
    assert read_dump(spark, str(tmp_path), "agents").isEmpty()
    (tmp_path / "agents.csv").write_text("userid,fname,lname\n1,Al,Yu,Jr.\n")
    with pytest.raises(MalformedRecordsError, match="4 fields"):
        read_dump(spark, str(tmp_path), "agents")
