"""Tests for the shuffles and physical operators in corpus query plans on large inputs."""

import pytest

from leadmill.llm import queries
from leadmill.llm.language_id import drop_unidentified
from tests.support.compare import get_physical_plan
from tests.support.plans import capture_plans, find_slow_operators, watching_writes


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.languages,
    ],
)
def test_texts_are_processed_once_without_shuffle(
    spark, sample_dumps, as_at_scale, query
):
    with watching_writes():
        _, plans = capture_plans(query, spark, sample_dumps)
    assert not find_slow_operators(plans)
    assert "Exchange" not in plans[-1] and plans[-1].count("compute(") == 1


def test_language_filter_does_not_shuffle(spark, sample_dumps, as_at_scale):
    docs = queries.read_table(spark, sample_dumps, "documents")
    assert "Exchange" not in get_physical_plan(drop_unidentified(docs, {}))


def test_deduplication_runs_no_python_on_the_executors(
    spark, sample_dumps, as_at_scale
):
    with watching_writes() as write_plans:
        result_df = queries.exact_copies(spark, sample_dumps)
    plans = "".join([*write_plans, get_physical_plan(result_df)])
    assert "min(content" in plans and not find_slow_operators([plans])
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))
