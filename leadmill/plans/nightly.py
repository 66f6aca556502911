"""Resumable nightly pipeline that runs all recurring exports and graph loads in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.plans.audiences import messaging, postal
from leadmill.plans.calls import log as calls
from leadmill.plans.cases import durations
from leadmill.plans.graph import loads
from leadmill.plans.leads.cleansing import lead_mart
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.session import run_concurrently
from leadmill.sources import files
from leadmill.sources.dumps import read_dump, read_recipients
from leadmill.sources.outputs import Outputs

log = logging.getLogger(__name__)

DUMPS = (
    "deals",
    "activity",
    "agents",
    "property_cases",
    "case_log",
    "label_aliases",
    "vendor_addresses",
    "campaigns",
    "email_sends",
)

# Steps within a group are independent and depend only on the outputs of earlier groups.
STEP_GROUPS = (
    ("lead_mart", "classified_activity", "last_agent"),
    (
        "contact_type_counts",
        "email_audience",
        "sms_audience",
        "vendor_mail_list",
        "crm_mail_list",
        "stage_days_report",
        "transfer_stage_days_report",
        "merge_contacts",
    ),
    ("upsert_activity_edges", "load_marketing_graph"),
    ("index_graph",),
)

# Output folder overrides; the default is the step name. None omits the step from the row counts.
GRAPH_FOLDERS = {
    "merge_contacts": None,
    "upsert_activity_edges": "graph/call_edges",
    "load_marketing_graph": "graph/touches",
    "index_graph": None,
}


def run_steps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    night: str,
    stop_after: str | None = None,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Run the steps that have no completion marker for this `night`, and return their names.

    All dumps are validated first, so an invalid one fails the run before anything is written. If
    `stop_after` is set, the run ends after the group containing that step.
    """
    steps = _build_steps(spark, input_dir, output_dir, as_of, rules)
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"Unknown step {stop_after!r}; choose one of {', '.join(steps)}"
        )
    checks = [partial(read_dump, spark, input_dir, name) for name in DUMPS]
    run_concurrently(spark, partial(read_recipients, spark, input_dir), *checks)

    def get_marker_path(name: str) -> str:
        return f"{output_dir}/nights/{night}/{name}.json"

    def run_step(name: str) -> str:
        with files.scratch_scope():
            steps[name]()
        files.create_json(
            spark, get_marker_path(name), {"night": night, "input_dir": input_dir}
        )
        log.info("Completed %s for %s", name, night)
        return name

    completed = []
    for group in STEP_GROUPS:
        pending = [
            name for name in group if not files.exists(spark, get_marker_path(name))
        ]
        completed += run_concurrently(
            spark, *(partial(run_step, name) for name in pending)
        )
        if stop_after in group:
            break
    return completed


def nightly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    night: str,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh all exports and the graph, and return each output's stored row count.

    `night` is the run ID, such as the run date. Rerunning with the same ID skips completed steps
    and runs the rest. `as_of` is passed to the two stage reports.
    """
    run_steps(spark, input_dir, output_dir, night, as_of=as_of, rules=rules)
    outputs = Outputs(spark, output_dir)
    folders = {
        name: GRAPH_FOLDERS.get(name, name) for group in STEP_GROUPS for name in group
    }
    row_counts = (
        outputs.read(folder).agg(
            F.lit(name).alias("output_name"), F.count("*").alias("row_count")
        )
        for name, folder in folders.items()
        if folder
    )
    return reduce(DataFrame.unionByName, row_counts)


def _build_steps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None,
    rules: Rules,
) -> dict[str, Callable[[], object]]:
    graph_args = (spark, input_dir, f"{output_dir}/graph")
    exports_kwargs = {"exports_dir": output_dir}
    as_of_kwargs = {"as_of": as_of} if as_of else {}

    def bind_export(
        job: Callable[..., DataFrame], **options: object
    ) -> Callable[[], object]:
        return partial(job, spark, input_dir, output_dir, rules=rules, **options)

    return {
        "lead_mart": bind_export(lead_mart),
        "classified_activity": bind_export(calls.classified_activity),
        "last_agent": bind_export(calls.last_agent),
        "contact_type_counts": bind_export(calls.contact_type_counts, **exports_kwargs),
        "email_audience": bind_export(messaging.email_audience, **exports_kwargs),
        "sms_audience": bind_export(messaging.sms_audience, **exports_kwargs),
        "vendor_mail_list": bind_export(postal.vendor_mail_list),
        "crm_mail_list": bind_export(postal.crm_mail_list),
        "stage_days_report": bind_export(durations.stage_days_report, **as_of_kwargs),
        "transfer_stage_days_report": bind_export(
            durations.transfer_stage_days_report, **as_of_kwargs
        ),
        "merge_contacts": partial(
            loads.merge_contacts, *graph_args, **exports_kwargs, rules=rules
        ),
        "upsert_activity_edges": partial(
            loads.load_calls, *graph_args, **exports_kwargs
        ),
        "load_marketing_graph": partial(loads.load_touches, *graph_args),
        "index_graph": partial(loads.index_graph, spark, f"{output_dir}/graph"),
    }
