"""Tests for merging sparse, table-wide updates without shuffling the target table."""

import pytest

from leadmill.operators import merge
from leadmill.operators.sizing import SMALL_INPUT_BYTES
from leadmill.sources.datasets import Dataset
from leadmill.sources.files import materialize
from tests.support.compare import get_physical_plan, rows_of
from tests.support.metrics import rows_shuffled
from tests.support.settings import LARGE_SCALE_CONF, configured

KEY = ("id", "tag")
FORCE_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}


def make_versions(ids_df, day):
    return ids_df.selectExpr(
        "id", "md5(string(id)) tag", f"timestamp_ntz'2019-01-0{day}' loaded_at"
    )


@pytest.fixture
def table(spark, out):
    initial_df = make_versions(spark.range(100_000), day=1)
    target = Dataset(spark, out, initial_df.schema)
    target.replace(initial_df)
    return target


@pytest.fixture
def corrections(spark):
    """Return updates for every 250th target row, plus two new rows."""
    return materialize(
        make_versions(spark.range(0, 100_500, 250, numPartitions=1), day=2)
    )


def test_bloom_filter_prunes_unmatched_target_rows_before_shuffle(
    spark, table, corrections
):
    def build_lookups():
        lookup_fns = (merge.unseen, merge.stored_matches)
        return [lookup_fn(table.read(), corrections, KEY) for lookup_fn in lookup_fns]

    with configured(spark, LARGE_SCALE_CONF):
        baseline_dfs = build_lookups()
        assert min(map(rows_shuffled, baseline_dfs)) > 100_000
        with configured(spark, FORCE_BLOOM_FILTER_CONF):
            bloom_filtered_dfs = build_lookups()
            assert all(
                "might_contain" in get_physical_plan(df) for df in bloom_filtered_dfs
            )
            assert max(map(rows_shuffled, bloom_filtered_dfs)) < 3000
    assert list(map(rows_of, bloom_filtered_dfs)) == list(map(rows_of, baseline_dfs))
    assert [df.count() for df in bloom_filtered_dfs] == [2, 400]


@pytest.mark.parametrize(
    "settings", [{SMALL_INPUT_BYTES: "0"}, LARGE_SCALE_CONF | FORCE_BLOOM_FILTER_CONF]
)
@pytest.mark.parametrize(
    ("apply", "added"), [(merge.upsert_latest, 2), (merge.update_latest, 0)]
)
def test_merge_results_are_consistent_across_configs(
    spark, table, corrections, settings, apply, added
):
    with configured(spark, settings):
        apply(table, corrections, KEY)
    changed_df = table.read().where("day(loaded_at) = 2")
    assert rows_of(changed_df, "id") == [(250 * n,) for n in range(400 + added)]
    assert table.read().count() == 100_000 + added


def test_small_upsert_does_not_shuffle_target_rows(table, corrections):
    assert (
        rows_shuffled(merge._upsert_rows(table.read(), corrections, KEY))
        == corrections.count()
    )


def test_composite_key_match_is_null_safe_with_bloom_filter(spark, table, corrections):
    key_exprs = ("id", "if(id < 500, null, tag) AS tag")
    target_df, batch_df = (
        df.selectExpr(*key_exprs) for df in (table.read(), corrections)
    )
    with configured(spark, LARGE_SCALE_CONF | FORCE_BLOOM_FILTER_CONF):
        assert merge.unseen(target_df, batch_df, KEY).count() == 2
