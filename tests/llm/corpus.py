"""Small test corpora. All languages, insults and malformed texts are synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import sort_rows

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

SYLLABLES = {
    "north": "ska vor lund eth bry nor holm ak sten ul".split(),
    "south": "ma lio ção pe ri ña do zu cel í".split(),
    "east": "жи ко вна тру ше ми дол ая пре ск".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "123 456",
    "  two  spaces   and a tail  ",
    "it's they'll've 'tis\n\nnew\r\nline",
    "no break  　 wide  \x85 \x1c gaps",
    "é è à ß. É, é",
    "😀👩‍👩‍👧 日本語のテキスト \U000e0041",
    "nul\x00byte ￿ <s> </s> <0x41> <|endoftext|>",
    "▁already ▁▁marked",
    "a" * 3001,
    "ab" * 700 + " " * 300 + "!" * 300,
]


def prose(seed, words=120, language="north"):
    """Generate sentences of random words in one of the synthetic languages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in tokens
    )


def make_sample_texts():
    """Return the edge-case texts, regular texts with one duplicate, and one very long text."""
    regular_texts = [
        prose(n, 20 + 7 * n, language) for n in range(6) for language in SYLLABLES
    ]
    return [*EDGE_CASE_TEXTS, *regular_texts, regular_texts[0], prose(99, 320_000)]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return spark.createDataFrame(to_arrow_table(rows))


def to_arrow_table(rows):
    """Convert (doc_id, text) or (doc_id, text, lang) tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def labels(spark, rows):
    """Create a DataFrame from (doc_id, label) tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def get_tokenizer_path(file_name):
    """Return the path of a public tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def query_documents(input_dir, sql):
    """Run a DuckDB query over the documents in `input_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{input_dir}/documents.parquet")
        )
        return sort_rows(connection.execute(sql).fetchall())
