"""Test streaming deduplication against reference SQL across runs, crashes and hash collisions."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadmill.llm import exact_dedup
from leadmill.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from leadmill.llm.queries import exact_copies
from leadmill.llm.selection import BLOOM_FILTER_WORDS
from leadmill.llm.sql_spec import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    to_arrow_table,
    documents,
    query_documents,
    make_sample_texts,
)
from tests.support.compare import rows_of

INPUT_BATCHES = (
    [(5, "aa"), (6, "bb"), (7, None), (8, "aa")],
    [(1, "aa"), (9, "bb"), (10, "cc"), (11, "")],
    [(2, "cc"), (12, "aa"), (13, "lone text")],
)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "landing zone" / "documents.parquet"
    source_dir.mkdir(parents=True)
    return source_dir


def write_input_batch(source_dir, batch_index):
    pq.write_table(
        to_arrow_table(INPUT_BATCHES[batch_index]),
        source_dir / f"part-{batch_index}.parquet",
    )


def test_sample_documents_match_reference_sql(spark, sample_dumps):
    expected = query_documents(sample_dumps, EXACT_DUPLICATES_SQL)
    assert rows_of(exact_copies(spark, sample_dumps)) == expected
    assert not all(kept for _, _, _, kept, _ in expected)


def test_edge_case_rows_match_reference_sql(spark, source):
    texts = [*make_sample_texts(), *make_sample_texts(), "A", "a ", *["hot"] * 40]
    rows = [*enumerate(texts), (4, "a"), (None, "a")]
    pq.write_table(to_arrow_table(rows), source / "all.parquet")
    docs_df = documents(spark, rows).withColumns(
        {"digest": F.lit(1), "keep_id": F.lit("x")}
    )
    assert rows_of(find_exact_duplicates(docs_df)) == query_documents(
        source.parent, EXACT_DUPLICATES_SQL
    )


def test_only_unfiltered_tables_are_streamed_from_source_files(spark, tmp_path):
    write_input_batch(tmp_path, 0)
    write_input_batch(tmp_path, 2)
    docs_df = spark.read.parquet(str(tmp_path))
    with mock.patch.object(exact_dedup, "DedupStream", wraps=DedupStream) as stream_spy:
        assert find_exact_duplicates(docs_df).count() == 7
        subset_df = find_exact_duplicates(docs_df.where("doc_id < 7"))
    assert rows_of(subset_df, "doc_id", "kept") == [(2, True), (5, True), (6, True)]
    read_in_place = [
        call.args[1].endswith(tmp_path.name) for call in stream_spy.call_args_list
    ]
    assert read_in_place == [True, False]


def test_state_persists_across_runs_and_crashes(spark, source, tmp_path, monkeypatch):
    stream = DedupStream(spark, str(source), str(tmp_path / "state"), bytes_per_batch=1)
    write_input_batch(source, 0)
    stream.catch_up()
    assert rows_of(stream.decisions()) == query_documents(
        source.parent, EXACT_DUPLICATES_SQL
    )
    assert list(tmp_path.glob("state/checkpoints/state/state/**/*.changelog"))

    original_check_hits = DedupStream._check_hits

    def crash_after_logging(*args):
        original_check_hits(*args)
        raise RuntimeError("stopped")

    write_input_batch(source, 1)
    write_input_batch(source, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupStream, "_check_hits", crash_after_logging)
        stream.catch_up()
    stream.catch_up()
    assert rows_of(stream.decisions()) == query_documents(
        source.parent, EXACT_DUPLICATES_SQL
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, source, tmp_path):
    def length_digest(content):
        return F.length(content).cast("string").cast("binary")

    stream = DedupStream(
        spark, str(source), str(tmp_path / "state"), digest=length_digest
    )
    for batch_index in (1, 2):
        write_input_batch(source, batch_index)
        stream.catch_up()
    expected = query_documents(source.parent, EXACT_DUPLICATES_SQL)
    assert rows_of(stream.decisions().drop("text_sha256")) == [
        row[:4] for row in expected
    ]


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    # This ID collides with ID 1 in the Bloom filter.
    colliding_id = 64 * BLOOM_FILTER_WORDS + 1
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (-3, "b"),
        (-3, "b"),
        (colliding_id, "c"),
        (None, "a"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"keep_id": F.lit(0), "word": F.lit(0)}
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (-3, "b"),
        (2, "a"),
        (colliding_id, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_hot_key_comparisons_are_salted(spark, source, tmp_path):
    for part in range(12):
        rows = [
            (100 * part + n, "odd" if (part, n) == (7, 7) else "hot")
            for n in range(100)
        ]
        pq.write_table(to_arrow_table(rows), source / f"part-{part}.parquet")
    state_dir = str(tmp_path / "state")
    stream = DedupStream(
        spark, str(source), state_dir, digest=lambda t: F.unhex(F.hex(F.length(t)))
    )
    stream.catch_up()
    collision_flags = pq.read_table(tmp_path / "state" / "hits")["collided"].to_pylist()
    assert len(collision_flags) > 1 and sum(collision_flags) == 1
    assert set(rows_of(stream.decisions(), "keep_id", "group_size")) == {
        (707, 1),
        (1199, 1199),
    }
