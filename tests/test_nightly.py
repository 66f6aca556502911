"""Tests for the nightly pipeline and the CLI."""

import os
from pathlib import Path

import pytest

from leadmill import cli
from leadmill.plans import nightly
from leadmill.plans.audiences.sql_spec import SMS_AUDIENCE_SQL
from leadmill.plans.graph.sql_spec import CALL_EDGES_SQL, TOUCHES_SQL
from leadmill.sources.outputs import Outputs
from leadmill.sources.schemas import SchemaMismatchError
from tests.support.compare import assert_matches_sql, query_rows
from tests.support.dumps import make_call, write_rows
from tests.support.failures import Stopped, fail_at_commit


def test_restart_skips_completed_steps_and_runs_remaining_steps(spark, odd_dumps, out):
    with fail_at_commit("sms_audience/draft"), pytest.raises(Stopped):
        nightly.nightly_refresh(spark, odd_dumps, out, "monday")
    resumed_steps = nightly.run_steps(spark, odd_dumps, out, "monday")
    assert resumed_steps == [
        "sms_audience",
        "upsert_activity_edges",
        "load_marketing_graph",
        "index_graph",
    ]

    row_counts = dict(
        nightly.nightly_refresh(spark, odd_dumps, out, "monday").collect()
    )
    assert len(row_counts) == 12 and all(row_counts.values())
    assert row_counts["load_marketing_graph"] == len(query_rows(odd_dumps, TOUCHES_SQL))
    outputs = Outputs(spark, out)
    assert_matches_sql(outputs.read("sms_audience"), odd_dumps, SMS_AUDIENCE_SQL)
    edges_df = outputs.read("graph/call_edges").drop("loaded_at")
    assert_matches_sql(edges_df, odd_dumps, CALL_EDGES_SQL)

    next_run_steps = nightly.run_steps(
        spark, odd_dumps, out, "tuesday", stop_after="lead_mart"
    )
    assert "lead_mart" in next_run_steps


def test_empty_dumps_produce_empty_outputs(spark, empty_dumps, out):
    row_counts = nightly.nightly_refresh(spark, empty_dumps, out, "monday").collect()
    assert [row.row_count for row in row_counts] == [0] * 12


def test_schema_mismatch_fails_run_before_any_write(spark, dumps, out):
    input_dir = dumps()
    write_rows(f"{input_dir}/email_sends.parquet", "agents", [])
    with pytest.raises(SchemaMismatchError, match="send_id"):
        nightly.nightly_refresh(spark, input_dir, out, "monday")
    assert not os.path.exists(out)


def test_cli_runs_jobs_and_lists_output_files(spark, odd_dumps, out, tmp_path, capsys):
    dir_args = ["--input-dir", odd_dumps, "--output-dir", out]
    cli.main(["lead_cohort_sales", *dir_args, "--as-of", "2000-01-01"])
    assert {
        row.observed for row in Outputs(spark, out).read("lead_cohort_sales").collect()
    } == {0}

    write_rows(
        tmp_path / "activity.parquet" / "first.parquet", "activity", [make_call(1, 1)]
    )
    cli.main(
        ["stream_daily_outcomes", "--landing-dir", str(tmp_path), "--output-dir", out]
    )
    assert Outputs(spark, out).read("live_daily_outcomes").count() == 1

    cli.main(["list_files", "--location", f"{out}/lead_cohort_sales"])
    listed_paths = capsys.readouterr().out.splitlines()
    assert listed_paths and all(
        Path(path).read_bytes().startswith(b"PAR1") for path in listed_paths
    )

    cli.main(["form_fee_export", *dir_args])
    (part_file,) = Path(out, "form_fee_export").glob("*.csv")
    assert part_file.read_text().startswith("record_id,dealid,mfee,fee\n")

    (tmp_path / "rules.json").write_text('{"message_groups": []}')
    cli.main(["segment_leads", *dir_args, "--rules", str(tmp_path / "rules.json")])
    assert Outputs(spark, out).read("segment_leads").isEmpty()


@pytest.mark.parametrize("command", ["lead_mart", "load_marketing_graph"])
def test_write_commands_require_persistent_output_location(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--input-dir", "dumps"])
