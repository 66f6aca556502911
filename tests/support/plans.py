"""Helpers for inspecting a job's physical plans, most of which feed writes rather than its result."""

from contextlib import contextmanager
from contextvars import ContextVar
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.support.compare import get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

_captured_plans = ContextVar("plans")


@contextmanager
def watching_writes():
    """Yield a list that records the plan of each DataFrame write, also feeding `capture_plans`."""
    write_plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            write_plans.append(plan := get_physical_plan(writer._df))
            _captured_plans.get([]).append(plan)
            return write(writer, *args, **kwargs)

        return wrapper

    patches = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet", "csv")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield write_plans


def capture_plans(job, *args):
    """Run a job and return its result along with the physical plans of its writes and result."""
    _captured_plans.set(plans := [])
    result = job(*args)
    return result, [*plans, get_physical_plan(result)]


def find_slow_operators(plans):
    """Return the `SLOW_OPERATORS` found in any of the plans. No job should need them."""
    return [
        operator
        for operator in SLOW_OPERATORS
        if any(operator in plan for plan in plans)
    ]


def find_ancestor_operators(plan, *substrings):
    """Return the ancestors of the one plan line containing all `substrings`, nearest first."""
    lines = plan.splitlines()
    (match_index,) = [
        n
        for n, line in enumerate(lines)
        if all(substring in line for substring in substrings)
    ]
    path_to_root = [lines[match_index]]
    for line in reversed(lines[:match_index]):
        if _indent_depth(line) < _indent_depth(path_to_root[-1]):
            path_to_root.append(line)
    return [line.lstrip(" :+-") for line in path_to_root[1:]]


def _indent_depth(line):
    return len(line) - len(line.lstrip(" :+-"))
