"""Streaming tests for late data, updates, duplicates and restarts. Personal data is synthetic."""

import itertools
import random
import shutil
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from leadmill.plans.calls.log import last_agent
from leadmill.sources import files
from leadmill.streaming import calls, emails, sign_ups
from leadmill.streaming.runner import (
    Landing,
    damaged_arrivals,
    count_committed_batches,
    read_join_state,
)
from tests.support.compare import rows_of
from tests.support.dumps import make_call, load_timestamp, write_rows
from tests.support.failures import fail_after_batch, fail_at_commit
from tests.support.settings import configured

SALE = "SALE-Sales Completed"


@pytest.fixture
def landing(tmp_path, either_size):
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def arrive(landing):
    """Return a function that writes the given rows to a new file in the landing zone."""
    file_counter = itertools.count()

    def write(name, *rows):
        write_rows(
            f"{landing.landing_dir}/{name}.parquet/{next(file_counter)}.parquet",
            name,
            rows,
        )

    return write


def fail_then_resume(run, path_fragment=None):
    injected_failure = (
        fail_at_commit(path_fragment) if path_fragment else fail_after_batch()
    )
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        run()
    return run()


def make_send(send_id, load_number, sent_at=datetime(2019, 1, 1), **fields):
    row = {
        "send_id": send_id,
        "email_id": 1,
        "email_address": "a@mail.example",
        "date_sent": sent_at,
    }
    return {**row, **fields, "loaded_at": load_timestamp(load_number)}


def test_stale_edge_version_is_ignored(spark, dumps, landing, arrive, out):
    input_dir = dumps(deals=[{"dealid": 1}])

    def run():
        return rows_of(
            calls.stream_activity_edges(spark, landing, input_dir, out),
            "dispid",
            "userid",
        )

    arrive(
        "activity",
        make_call(1, 1, load=5, userid=50),
        make_call(2, 1),
        make_call(3, 99),
    )
    assert run() == [(1, 50), (2, 1)]
    arrive(
        "activity",
        make_call(1, 1, load=2, userid=20),
        make_call(2, 1, load=3, userid=None),
    )
    assert fail_then_resume(run, "call_edges/commits") == [(1, 50), (2, None)]


@pytest.mark.parametrize(
    ("either_size", "stop"),
    [("small", "agent/changes"), ("as_at_scale", None)],
    indirect=["either_size"],
)
def test_correction_restores_previous_agent(spark, dumps, landing, arrive, out, stop):
    def run():
        return rows_of(
            calls.stream_last_agent(spark, landing, dumps(), out), "dealid", "userid"
        )

    arrive(
        "activity",
        make_call(1, 1, day="20190101", userid=10),
        make_call(2, 1, userid=20),
        make_call(3, 2),
    )
    assert run() == [(1, 20), (2, 1)]
    arrive(
        "activity",
        make_call(2, 3, load=1, userid=20),
        make_call(3, 2, "FILEUPDATE-x", load=1),
    )
    assert fail_then_resume(run, stop) == [(1, 10), (3, 20)]
    arrive("activity", make_call(2, 1, userid=20))
    assert run() == [(1, 10), (3, 20)]


@pytest.mark.parametrize("stop", ["outcomes/commits", None])
def test_corrected_call_updates_counts_exactly_once(spark, landing, arrive, out, stop):
    def run():
        return rows_of(
            calls.stream_daily_outcomes(spark, landing, out), "role", "calls"
        )

    arrive(
        "activity",
        make_call(1, 1),
        make_call(1, 1),
        make_call(2, None, "DUPE-x"),
        make_call(3, 1),
    )
    assert run() == [("Fronter", 2), ("Other", 1)]
    arrive("activity", make_call(1, 1, SALE, load=1), make_call(2, 1, None, load=1))
    assert fail_then_resume(run, stop) == [("Closer", 1), ("Fronter", 1)]


def test_streams_csv_calls_and_reports_malformed_records(spark, tmp_path, landing, out):
    activity_dir = tmp_path / "landing" / "activity.csv"
    activity_dir.mkdir(parents=True)
    (activity_dir / "monday.csv").write_text(
        "dispid,dealid,userid,dispo,dispo_date,time_est,description,loaded_at\n"
        '1,1,,LMS-x,20190105,,"a note,\non two lines",2019-01-06 02:00:00\n'
        "2,1,,LMS-x,20190105\n"
        "3,1,,LMS-x,20190105,,a note, unquoted,2019-01-06 02:00:00\n"
    )
    counts = calls.stream_daily_outcomes(spark, landing, out)
    assert rows_of(counts) == [
        (date(2019, 1, 5), "Fronter", "Neutral", "Not Contacted", 1)
    ]
    malformed = damaged_arrivals(spark, landing.landing_dir)
    assert rows_of(malformed, "first_field", "verdict") == [
        ("2", "too_few"),
        ("3", "too_many"),
    ]


def test_late_call_merges_two_sessions(spark, landing, arrive, out):
    def run():
        sessions = rows_of(calls.stream_call_spells(spark, landing, out))
        return [
            (dealid, start.day, end.day, count)
            for dealid, start, end, count in sessions
        ]

    arrive(
        "activity",
        make_call(1, 1, day="20190101"),
        make_call(1, 1, day="20190115", load=1),
        make_call(2, 2),
    )
    assert run() == [(1, 1, 1, 1), (1, 15, 15, 1), (2, 5, 5, 1)]
    arrive("activity", make_call(3, 1, day="20190108"), make_call(4, 1, day="20190123"))
    expected = [(1, 1, 15, 2), (1, 23, 23, 1), (2, 5, 5, 1)]
    assert fail_then_resume(run, "spells/changes") == expected


@pytest.mark.parametrize("either_size", ["small"], indirect=True)
def test_results_are_independent_of_batch_boundaries(
    spark, dumps, landing, arrive, out
):
    rng = random.Random(3)

    def make_call_version(dispid, load_number):
        day = f"2019{rng.randint(1, 3):02d}{rng.randint(1, 30):02d}"
        outcome = rng.choice(["LMS-x", "LMS-x", "DUPE-x"])
        dealid = dispid % 12 + (rng.random() < 0.2)
        return make_call(dispid, dealid, outcome, day, load_number, rng.randrange(5))

    rows = [
        make_call_version(dispid, load_number)
        for dispid in range(50)
        for load_number in range(3)
    ]
    rng.shuffle(rows)
    for batch_index in range(5):
        arrive("activity", *rows[batch_index::5])
    input_dir = dumps(activity=rows)
    streamed = calls.stream_last_agent(spark, landing, input_dir, out)
    assert rows_of(streamed) == rows_of(last_agent(spark, input_dir))
    single_batch = calls.stream_call_spells(
        spark, Landing(landing.landing_dir), f"{out}/at once"
    )
    assert rows_of(calls.stream_call_spells(spark, landing, out)) == rows_of(
        single_batch
    )


def test_small_batch_io_does_not_scale_with_history_size(
    spark, dumps, tmp_path, as_at_scale, monkeypatch
):
    def get_total_io_bytes():
        (fs_stats,) = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()[:1]
        return fs_stats.getBytesRead() + fs_stats.getBytesWritten()

    @contextmanager
    def record_io_after_batch():
        yield
        io_totals.append(get_total_io_bytes())

    def measure_batch_io(history_size):
        landing = Landing(str(tmp_path / f"{history_size}"), files_per_batch=1)
        spark.range(history_size, numPartitions=1).selectExpr(
            "id AS dispid",
            "id div 2 AS dealid",
            "xxhash64(id) AS userid",
            "'LMS-x' AS dispo",
            "'20190105' AS dispo_date",
            "timestamp_ntz'2019-01-06' AS loaded_at",
        ).write.parquet(f"{landing.landing_dir}/activity.parquet/history")
        batch = [make_call(15, 9, load=1), make_call(history_size, 3)]
        write_rows(
            f"{landing.landing_dir}/activity.parquet/batch.parquet", "activity", batch
        )
        calls.stream_last_agent(spark, landing, dumps(), landing.landing_dir)
        calls.stream_call_spells(spark, landing, landing.landing_dir)
        return io_totals[-1] - io_totals[-2] + io_totals[-3] - io_totals[-4]

    io_totals = []
    monkeypatch.setattr(files, "scratch_scope", record_io_after_batch)
    # Bytes are a proxy for rows, so disable dictionary encoding: reading any page loads the whole
    # dictionary for its row group. Also disable vectored reads, which Hadoop's statistics omit.
    settings = {
        "parquet.page.row.count.limit": 1000,
        "parquet.enable.dictionary": False,
        "parquet.hadoop.vectored.io.enabled": False,
    }
    with configured(spark, settings):
        assert measure_batch_io(400_000) < 2 * measure_batch_io(40_000)


def test_all_sends_with_hot_key_join_to_their_sale(spark, dumps, landing, arrive, out):
    input_dir = dumps(deals=[{"dealid": 1, "email_address": "a@mail.example"}])
    arrive("email_sends", *(make_send(n, 0) for n in range(60)))
    arrive("activity", make_call(1, 1, SALE, "20190103"))
    conversions = emails.stream_send_conversions(spark, landing, input_dir, out)
    assert rows_of(conversions, "send_id") == [(n,) for n in range(60)]


@pytest.mark.parametrize("either_size", ["as_at_scale"], indirect=True)
@pytest.mark.parametrize(
    ("folder", "later_salts"), [("out", 8), ("my out", emails.DEFAULT_SALT_COUNT)]
)
def test_key_that_becomes_hot_is_salted_without_losing_matches(
    spark, dumps, landing, arrive, tmp_path, folder, later_salts
):
    out = str(tmp_path / folder)
    input_dir = dumps(deals=[{"dealid": 1, "email_address": "a@mail.example"}])
    january_ids = range(1, 60)
    march_ids = range(60, 160)
    arrive("email_sends", make_send(0, 0), make_send(160, 0, datetime(2019, 3, 1)))
    arrive("activity", make_call(1, 1, SALE, "20190103"))
    emails.stream_send_conversions(spark, landing, input_dir, out)
    skewed_sends = [make_send(n, 1) for n in january_ids] + [
        make_send(n, 1, datetime(2019, 3, 1)) for n in march_ids
    ]
    arrive("email_sends", *skewed_sends)
    arrive("activity", make_call(2, 1, SALE, "20190303"))
    conversions = rows_of(
        emails.stream_send_conversions(spark, landing, input_dir, out),
        "send_id",
        "dispid",
    )
    assert sorted(conversions) == [(n, 1) for n in (0, *january_ids)] + [
        (n, 2) for n in (*march_ids, 160)
    ]
    checkpoint_copy = shutil.copytree(
        f"{out}/live_send_conversions/checkpoint", f"{tmp_path}/copy"
    )
    join_state = read_join_state(spark, checkpoint_copy, "left")
    salt_counts = (
        join_state.selectExpr("month(sent_at) AS month", "salt")
        .distinct()
        .groupBy("month")
        .count()
    )
    assert rows_of(salt_counts) == [(1, emails.DEFAULT_SALT_COUNT), (3, later_salts)]


def test_detects_uncommitted_batch(spark, tmp_path):
    def add_entry_and_count_batches(entry):
        files.create(spark, f"{tmp_path}/{entry}", b"")
        return count_committed_batches(spark, str(tmp_path))

    entries = ("metadata", "offsets/0", "commits/0", "offsets/1", "commits/1")
    assert list(map(add_entry_and_count_batches, entries)) == [0, None, 1, None, 2]


@pytest.mark.parametrize("either_size", ["as_at_scale"], indirect=True)
def test_detects_hot_keys_in_csv_input(spark, dumps, landing, arrive, tmp_path):
    out = str(tmp_path / "out")
    input_dir = dumps(
        deals=[{"dealid": 1, "email_address": "a@mail.example"}],
        email_sends=[make_send(n, 0) for n in range(60)],
    )
    sends = spark.read.parquet(f"{input_dir}/email_sends.parquet")
    sends.write.csv(f"{landing.landing_dir}/email_sends.csv", header=True)
    arrive("activity", make_call(1, 1, SALE, "20190103"))
    assert emails.stream_send_conversions(spark, landing, input_dir, out).count() == 60
    join_state = read_join_state(
        spark, f"{out}/live_send_conversions/checkpoint", "left"
    )
    assert join_state.select("salt").distinct().count() > emails.DEFAULT_SALT_COUNT


def test_update_with_null_engagement_retracts_opens(spark, landing, arrive, out):
    def run():
        counts = emails.stream_email_engagement(spark, landing, out)
        return rows_of(counts, "sends", "read_sends", "opens")

    arrive(
        "email_sends",
        make_send(1, 1, is_read="1", open_count="3.0"),
        make_send(2, 1, open_count="n/a"),
    )
    assert run() == [(2, 1, 3)]
    arrive("email_sends", make_send(1, 2), make_send(2, 0, is_read="1", open_count="9"))
    assert fail_then_resume(run) == [(2, 0, 0)]


def test_conversion_is_appended_once_regardless_of_arrival_order(
    spark, dumps, landing, arrive, out
):
    input_dir = dumps(deals=[{"dealid": 1, "email_address": "A@mail.example"}])

    def run():
        conversions = emails.stream_send_conversions(spark, landing, input_dir, out)
        return rows_of(conversions, "send_id", "dispid")

    arrive("email_sends", make_send(1, 0))
    arrive(
        "activity", make_call(1, 1, SALE, "20190107"), make_call(2, 1, SALE, "20190108")
    )
    assert run() == [(1, 1)]
    arrive("email_sends", make_send(1, 1), make_send(2, 0, datetime(2019, 1, 7, 9)))
    arrive(
        "activity",
        make_call(1, 1, SALE, "20190107", load=1),
        make_call(3, 1, SALE, "20190102"),
    )
    assert run() == [(1, 1), (1, 3), (2, 2)]


def test_deduplicates_sign_ups_by_email_keeping_lowest_record_id(
    spark, dumps, landing, arrive, out
):
    input_dir = dumps(
        deals=[{"dealid": n, "email_address": "ann@mail.example"} for n in (8, 4)]
    )

    def run():
        return rows_of(sign_ups.stream_form_leads(spark, landing, input_dir, out))

    def make_sign_up(record_id, email, **fields):
        return {"record_id": record_id, "feed": "form_lead", "email": email, **fields}

    arrive(
        "inbound_records",
        make_sign_up(5, "ann@mail.example", phone="0205550143"),
        make_sign_up(6, "x"),
    )
    assert run() == [("ann@mail.example", 5, "there", "0205550143", 1, 4)]
    arrive("inbound_records", make_sign_up(2, "ANN@mail.example", full_name="ann lee"))
    expected = [("ann@mail.example", 2, "Ann Lee", None, 2, 4)]
    assert fail_then_resume(run, "form_leads/changes") == expected


def test_sign_up_batch_writes_only_changed_rows(spark, dumps, landing, arrive, out):
    def ingest_sign_ups(record_ids):
        rows = [
            {"record_id": n, "feed": "form_lead", "email": f"p{n % 50}@mail.example"}
            for n in record_ids
        ]
        arrive("inbound_records", *rows)
        sign_ups.stream_form_leads(spark, landing, dumps(), out)

    ingest_sign_ups(range(50))
    ingest_sign_ups([57])
    changes = spark.read.parquet(f"{out}/live_form_leads/changes").where("batch = 1")
    assert rows_of(changes, "email", "submissions") == [("p7@mail.example", 2)]
    current_rows = rows_of(
        sign_ups.live_form_leads(spark, out), "record_id", "submissions"
    )
    assert current_rows == [(n, 1 + (n == 7)) for n in range(50)]
