"""Tests for erasing leads from the stored graph and all its copies. All personal data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadmill.plans.attribution.changes import attribution_changes
from leadmill.plans.graph import erasure, history, loads, sales, timelines
from leadmill.plans.graph.access import StoredGraph
from leadmill.plans.graph.sql_spec import LAST_MESSAGES_SQL
from leadmill.plans.leads.cleansing import build_lead_mart
from leadmill.plans.leads.sql_spec import IDENTITY_CLUSTERS_SQL
from leadmill.sources import files, scrubbing
from tests.support.compare import assert_matches_sql, rows_of, query_rows
from tests.support.dumps import make_call
from tests.support.failures import Stopped
from tests.support.plans import watching_writes
from tests.support.settings import LARGE_SCALE_CONF, configured


def read_all_parquet_rows(location):
    """Return rows by path for all current and stale Parquet files, excluding the `erased` table."""
    paths = (
        path for path in Path(location).rglob("*.parquet") if "erased" not in path.parts
    )
    return {path: pq.ParquetFile(path).read().to_pylist() for path in paths}


def write_erasure_request(tmp_path, *dealids):
    (tmp_path / "requests.csv").write_text("\n".join(map(str, ["dealid", *dealids])))
    return str(tmp_path / "requests.csv")


def test_erased_leads_are_purged_from_all_files_and_not_reloaded(
    spark, odd_dumps, graph, tmp_path
):
    mart = build_lead_mart(spark, odd_dumps)
    history.update_lead_history(
        graph, mart.withColumn("status", mart.state), date(2019, 1, 1)
    )
    history.update_lead_history(graph, mart, date(2019, 2, 1))
    graph.touch_table.compact(["dealid"])
    attribution_changes(spark, graph.location)
    graph.build_index()
    rows_before = read_all_parquet_rows(graph.location)

    clusters = query_rows(
        odd_dumps, f"SELECT dealid, cluster_id FROM ({IDENTITY_CLUSTERS_SQL})"
    )
    requested = dict(clusters[::40])
    erased_ids = {
        dealid for dealid, cluster in clusters if cluster in requested.values()
    }
    report = erasure.erase_leads(
        spark, odd_dumps, graph.location, write_erasure_request(tmp_path, *requested)
    )
    assert {row.dealid for row in report.collect()} == erased_ids
    assert len(requested) < len(erased_ids) < len(clusters)
    assert read_all_parquet_rows(graph.location) == {
        path: [row for row in rows if row.get("dealid") not in erased_ids]
        for path, rows in rows_before.items()
    }
    assert rows_of(graph.erased_table.read()) == [
        (dealid,) for dealid in sorted(erased_ids)
    ]
    remaining_sql = (
        f"FROM ({LAST_MESSAGES_SQL}) WHERE dealid NOT IN {tuple(erased_ids)}"
    )
    assert_matches_sql(
        sales.last_message(spark, "", graph.location), odd_dumps, remaining_sql
    )

    loads.load_marketing_graph(spark, odd_dumps, graph.location)
    history.update_lead_history(graph, mart, date(2019, 3, 1))
    stored_ids = {
        row.get("dealid")
        for rows in read_all_parquet_rows(graph.location).values()
        for row in rows
    }
    assert not stored_ids & erased_ids


def test_all_erased_leads_are_purged_from_every_timeline_version(
    spark, dumps, out, tmp_path
):
    emails = {1: "ann@mail.example", 2: "ann@mail.example", 3: "bo@mail.example"}
    emails |= {dealid: f"other{dealid}@mail.example" for dealid in range(4, 20)}
    leads = [
        {"dealid": n, "email_address": emails[n], "datecr": "20190105"} for n in emails
    ]
    input_dir = dumps(deals=leads)
    timelines_dir = str(tmp_path / "time lines")

    def look_up_ids(**filters):
        events = timelines.look_up_timelines(spark, timelines_dir, **filters)
        return [row.dealid for row in events.collect()]

    loads.merge_contacts(spark, input_dir, out)
    for _ in range(2):
        timelines.lead_timelines(spark, input_dir, out, timelines_dir)
    assert look_up_ids(email=emails[1]) == [1, 2]
    with pytest.raises(FileNotFoundError, match="no timelines"):
        erasure.erase_leads(
            spark,
            input_dir,
            out,
            write_erasure_request(tmp_path, 4),
            [f"{timelines_dir}-mistyped"],
        )
    erasure.erase_leads(spark, input_dir, out, write_erasure_request(tmp_path, 3))
    erasure.erase_leads(
        spark, input_dir, out, write_erasure_request(tmp_path, 2), [timelines_dir]
    )

    remaining_ids = list(range(4, 20))
    assert {
        row["dealid"]
        for rows in read_all_parquet_rows(timelines_dir).values()
        for row in rows
    } == set(remaining_ids)
    assert look_up_ids() == remaining_ids
    assert (
        look_up_ids(email=emails[1]),
        look_up_ids(dealid=3),
        look_up_ids(email=emails[4]),
    ) == ([], [], [4])


def test_interrupted_erasure_leaves_no_orphaned_edges(
    spark, dumps, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(scrubbing, "FILES_AT_ONCE", 1)
    shared_email = {"email_address": "ann@mail.example"}
    input_dir = dumps(
        deals=[
            {"dealid": 1, **shared_email},
            {"dealid": 2, **shared_email},
            {"dealid": 3},
        ],
        activity=[make_call(1, 1), make_call(2, 1), make_call(3, 3)],
    )
    loads.merge_contacts(spark, input_dir, out)
    loads.load_calls(spark, input_dir, out)
    graph = StoredGraph(spark, out)
    replace_content = files.replace_content

    def fail_on_contacts(spark, location, staged_path):
        if "/contacts/" in location:
            raise Stopped(location)
        replace_content(spark, location, staged_path)

    def count_by_lead(df):
        return Counter(row.dealid for row in df.collect())

    requests_path = write_erasure_request(tmp_path, 2, 2, 99, "NA")
    with mock.patch.object(files, "replace_content", fail_on_contacts), pytest.raises(
        Stopped
    ):
        erasure.erase_leads(spark, input_dir, out, requests_path)
    assert count_by_lead(graph.contacts()) == {1: 1, 2: 1, 3: 1}
    assert count_by_lead(loads.load_calls(spark, input_dir, out)) == {3: 1}

    report = erasure.erase_leads(spark, input_dir, out, requests_path)
    assert rows_of(report) == [(1, 2, 1), (2, 2, 1), (99, 99, 0)]
    assert count_by_lead(graph.contacts()) == {3: 1}
    with mock.patch.object(files, "replace_content", side_effect=Stopped):
        erasure.erase_leads(spark, input_dir, out, requests_path)
    assert count_by_lead(graph.erased_table.read()) == {1: 1, 2: 1, 99: 1}


def test_scrub_preserves_row_order_without_shuffle_or_sort(spark, tmp_path):
    dealids_by_file = {
        "mixed": [None, *range(3000, 0, -1)] * 2,
        "doomed": [3] * 70,
        "clean": [1, 2],
    }
    for name, dealids in dealids_by_file.items():
        table = pa.table(
            {"dealid": dealids, "note": list(map(str, range(len(dealids))))}
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=500)
    rows_before = read_all_parquet_rows(tmp_path)
    clean_bytes = (tmp_path / "clean.parquet").read_bytes()
    erased_ids = range(0, 3001, 3)
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "16k"}
    with configured(
        spark, LARGE_SCALE_CONF | small_split_conf
    ), watching_writes() as write_plans:
        scrubbing.scrub(str(tmp_path), spark.range(0, 3001, 3).toDF("dealid"))
        assert small_split_conf.items() <= spark.conf.getAll.items()
    assert read_all_parquet_rows(tmp_path) == {
        path: [row for row in rows if row["dealid"] not in erased_ids]
        for path, rows in rows_before.items()
    }
    assert (tmp_path / "clean.parquet").read_bytes() == clean_bytes
    (rewrite_plan,) = [
        plan for plan in write_plans if "note#" in plan and "FileScan" in plan
    ]
    assert (
        "Exchange hashpartitioning" not in rewrite_plan and "Sort" not in rewrite_plan
    )


def test_file_batches_are_limited_by_bitmap_word_count(monkeypatch):
    monkeypatch.setattr(scrubbing, "WORDS_AT_ONCE", 10)
    affected_files = [(1, 30, "a"), (2, 4, "b"), (3, 6, "c"), (4, 1, "d")]
    assert list(scrubbing._iter_file_batches(affected_files)) == [
        [(1, "a")],
        [(2, "b"), (3, "c")],
        [(4, "d")],
    ]
