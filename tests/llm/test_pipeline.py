"""Tests for the corpus pipeline on synthetic cases, and for label leakage in the queries."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadmill.llm import queries
from leadmill.llm.__main__ import main
from tests.llm.corpus import SYLLABLES, to_arrow_table, documents, prose
from tests.support.compare import rows_of

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# The insults are synthetic test data.
CLEAN_DOCS = [
    (n, prose(n, 150, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 60)
]
TOXIC_DOCS = [
    (n, f"{prose(n, 70)} dolt {prose(-n, 70)} nitwit", "north") for n in range(200, 240)
]
LABEL_ROWS = [(n, n % 2, int(n >= 200)) for n, _, _ in CLEAN_DOCS + TOXIC_DOCS]


def write_tables(directory, doc_rows, label_rows):
    directory.mkdir()
    docs = to_arrow_table(doc_rows)
    for column in ("toxicity", "lang_pred", "keep_id", "component_id", "n_tokens"):
        docs = docs.append_column(column, pa.array(["own"] * len(docs), pa.string()))
    pq.write_table(docs, directory / "documents.parquet")
    table = pa.Table.from_pylist(
        [dict(zip(LABEL_SCHEMA.names, row)) for row in label_rows], LABEL_SCHEMA
    )
    pq.write_table(table, directory / "labels.parquet")
    return str(directory)


def test_stages_drop_expected_rows_and_rerun_reuses_outputs(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        (300, f"{prose(300, 70)} d0lt {prose(301, 70)} n i t w i t", "north"),
        (301, None, None),
        (302, "12 34 56", "north"),
        (303, CLEAN_DOCS[5][1], None),
        (304, CLEAN_DOCS[6][1] + " ska", "north"),
        (305, prose(305, 30_000), "north"),
        CLEAN_DOCS[7],
    ]
    input_dir = write_tables(
        tmp_path / "in", CLEAN_DOCS + TOXIC_DOCS + edge_cases, LABEL_ROWS
    )
    batches = rows_of(corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")))

    def read_output_ids(stage):
        (stage_dir,) = (tmp_path / "out" / stage).glob("*/")
        table = pq.read_table(stage_dir)
        assert (
            table.column_names == pq.read_schema(f"{input_dir}/documents.parquet").names
        )
        assert set(table["keep_id"].to_pylist()) == {"own"}
        return sorted(table["doc_id"].to_pylist())

    clean_ids = [n for n, _, _ in CLEAN_DOCS]
    assert read_output_ids("toxicity") == sorted(
        [*clean_ids, 7, 301, 302, 303, 304, 305]
    )
    assert read_output_ids("language_id") == sorted([*clean_ids, 7, 303, 304, 305])
    assert read_output_ids("exact_dedup") == sorted({*clean_ids, 303, 304, 305} - {5})
    assert read_output_ids("jaccard_join") == sorted({*clean_ids, 303, 305} - {5})
    assert sorted({row[0] for row in batches}) == read_output_ids("jaccard_join")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert (
        rows_of(corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))) == batches
    )


def test_empty_input_produces_no_batches(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path / "in", [], [])).count() == 0
    )


def test_keeps_texts_with_letters_when_language_labels_are_missing(spark):
    docs = documents(
        spark, [(1, "some words", None), (2, "12 34", None), (3, None, None)]
    )
    assert rows_of(corpus_pipeline.remove_unidentified(spark, docs, ""), "doc_id") == [
        (1,)
    ]


def test_cli_writes_query_result(spark, tmp_path, out):
    input_dir = write_tables(tmp_path / "in", [(1, None, None)], [])
    main(["token_counts", "--input-dir", input_dir, "--output-dir", out])
    assert rows_of(spark.read.parquet(out)) == [(1, 0)]


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.toxicity_scores, queries.languages]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    def get_fold(doc_id, num_folds):
        return zlib.crc32(str(doc_id).encode()) % num_folds

    rows = [
        (n, text, "other" if get_fold(n, 3) == 1 else lang)
        for n, text, lang in CLEAN_DOCS + TOXIC_DOCS
    ]
    flipped_labels = [
        (n, 1 - a, 1 - b) if get_fold(n, 5) == 0 else (n, a, b)
        for n, a, b in LABEL_ROWS
    ]
    baseline = rows_of(
        query(
            spark, write_tables(tmp_path / "true", CLEAN_DOCS + TOXIC_DOCS, LABEL_ROWS)
        )
    )
    assert (
        rows_of(query(spark, write_tables(tmp_path / "false", rows, flipped_labels)))
        == baseline
    )
    num_folds, test_fold = (3, 1) if query is queries.languages else (5, 0)
    assert [row[:2] for row in baseline] == [
        (n, get_fold(n, num_folds) == test_fold) for n, _, _ in rows
    ]
