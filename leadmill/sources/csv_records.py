"""Splittable reader for multiline CSV, where quoted fields contain line breaks.

Spark's built-in reader assigns such a file to a single task, because a line alone doesn't show
whether it starts inside quotes. This reader processes the file as blocks of lines, in two passes:

1. Compute each block's final quote state for both initial states, outside and inside quotes. A
   prefix scan over these transitions, one row per block, resolves each block's actual start state.
2. Join each block's lines into records and split them into fields with Spark's parser. Only
   fragments of the few records that cross a block boundary are shuffled.

A quote only opens at the start of a field, so a stray one as in `5" nail` doesn't affect parsing.
"""

from __future__ import annotations

import codecs
import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.session import ship_package
from leadmill.sources.files import escape_glob, file_name, read_first_line, materialize
from leadmill.sources.schemas import SchemaMismatchError, require_columns

ACCEPTED = "accepted"
TOO_FEW = "too_few"
TOO_MANY = "too_many"
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
SUPPORTED_ENCODINGS = ("iso8859-1", "utf-8", "ascii")

# Patterns for lines that end inside quotes, when starting outside and inside quotes respectively.
_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_OPENING_QUOTE_PREFIX = f'(?:(?:"{_QUOTED}")?{_BARE},)*"'
OPENS_QUOTE_PATTERN = f"^{_OPENING_QUOTE_PREFIX}{_QUOTED}$"
STAYS_IN_QUOTE_PATTERN = f'^(?:{_QUOTED}"{_BARE},{_OPENING_QUOTE_PREFIX})?{_QUOTED}$'

# Sentinel for `begun_in` (a record's starting block) when no record crosses a block boundary.
NO_CONTINUATION = -1

MAX_ATTEMPTS = 5

# Assume an unclosed quote if the blocks fully spanned by one record exceed this many bytes.
LONGEST_RECORD = 100 << 20

# Block metadata is repeated on every line, so files are identified by a path hash to keep it small.
BLOCK_SCHEMA = "file long, block long, length long"
QUOTE_STATE_SCHEMA = (
    f"{BLOCK_SCHEMA}, opens boolean, stays_open boolean, never_closes boolean"
)
FRAGMENT_SCHEMA = f"{BLOCK_SCHEMA}, begun_in long, is_header boolean, raw binary"
REJECTED_SCHEMA = (
    "file_name string, verdict string, fields int, first_field string, raw_text string"
)

type Paths = str | list[str]


class MalformedRecordsError(ValueError):
    """Raised when a record is unterminated or its field count differs from the header's."""


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV records, split into accepted and rejected. Headers and blank lines are excluded.

    `accepted` has the header's columns as strings. `rejected` has file_name, verdict (`TOO_FEW` or
    `TOO_MANY`), fields (the field count), first_field and raw_text.
    """

    accepted: DataFrame
    rejected: DataFrame

    def require_intact(self) -> None:
        """Raise `MalformedRecordsError` with a sample record if any record was rejected."""
        if sample := self.rejected.first():
            raise MalformedRecordsError(
                f"{sample.file_name} has {sample.fields} fields in {sample.raw_text:.200}"
            )


def read_records(spark: SparkSession, location: str, encoding: str) -> CsvRecords:
    """Parse a CSV file with a header, or a directory of them, and materialize it in scratch space.

    Supports LF and CRLF line endings, and Latin-1 or UTF-8 encoding. Invalid UTF-8 bytes are
    replaced with U+FFFD. Raises `SchemaMismatchError` if the files have different headers.
    """
    is_latin = _is_latin1(encoding)
    reader = spark.read.options(
        **QUOTE_OPTIONS, encoding="ISO-8859-1" if is_latin else "UTF-8"
    )
    columns = reader.csv(
        location, header=True, multiLine=True, recursiveFileLookup=True
    ).columns
    if not columns:
        raise SchemaMismatchError(f"{location} has no header")
    records = _read_fields(spark, location, len(columns), is_latin)
    return CsvRecords(records.accepted.toDF(*columns), records.rejected)


def read_mixed_records(
    spark: SparkSession, locations: Sequence[str], encoding: str, schema: StructType
) -> CsvRecords:
    """Like `read_records`, but headers may differ as long as each contains `schema`'s columns.

    `accepted` has file_name and those columns as strings. Each record is validated against its own
    file's header, and files with the same header are scanned together. Empty files are skipped.
    """
    is_latin = _is_latin1(encoding)
    paths_by_header = defaultdict(list)
    uris = (
        spark.read.load(list(locations), "binaryFile").inputFiles() if locations else []
    )
    for path in sorted(map(unquote, uris)):
        if header := read_first_line(spark, path):
            paths_by_header[header].append(escape_glob(path))
    string_schema = ", ".join(
        f"`{name}` string" for name in ("file_name", *schema.names)
    )
    accepted, rejected = (
        spark.createDataFrame([], ddl).limit(0)
        for ddl in (string_schema, REJECTED_SCHEMA)
    )
    for header, paths in paths_by_header.items():
        (columns,) = csv.reader([header.decode(encoding, "replace")])
        require_columns(columns, schema, paths[0])
        records = _read_fields(
            spark, paths, len(columns), is_latin, with_file_name=True
        )
        selected_cols = (f"field_{columns.index(name)}" for name in schema.names)
        accepted = accepted.union(records.accepted.select("file_name", *selected_cols))
        rejected = rejected.union(records.rejected)
    return CsvRecords(accepted, rejected)


def _is_latin1(encoding: str) -> bool:
    if codecs.lookup(encoding).name not in SUPPORTED_ENCODINGS:
        raise ValueError(f"Dumps must be in Latin-1 or UTF-8, not in {encoding}")
    return codecs.lookup(encoding).name == SUPPORTED_ENCODINGS[0]


def _read_fields(
    spark: SparkSession,
    location: Paths,
    width: int,
    is_latin: bool,
    with_file_name: bool = False,
) -> CsvRecords:
    """Parse files that share a header into positional columns field_0, field_1 and so on."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    file_names = files_df.select(F.xxhash64(path), file_name(path)).toDF(
        "file", "file_name"
    )
    fragments = _parse_fragments(spark, location, width, is_latin)
    records = fragments.where(F.col("begun_in") == NO_CONTINUATION).select(
        "file", "is_header", "record"
    )
    records = records.union(
        _reassemble_fragments(
            fragments.where(F.col("begun_in") != NO_CONTINUATION), width
        )
    )
    headers = records.where("is_header").groupBy("record").agg(F.min("file")).take(2)
    if len(headers) > 1:
        file_a, file_b = (
            file_names.where(f"file = {file_id}").first().file_name
            for _, file_id in headers
        )
        raise SchemaMismatchError(
            f"{file_a} and {file_b} in {location} have different headers"
        )
    data_df = records.where(~F.col("is_header")).select("file", "record.*")
    delimiters = F.regexp_replace("raw_text", '(?<![^,])"(?:[^"]++|"")*+"?|[^,]++', "")
    field_count = F.length(delimiters) + 1
    # Safe to broadcast: one row per input file, which the driver already lists.
    joined_df = data_df.join(F.broadcast(file_names), "file", "left")
    rejected = joined_df.where(F.col("raw_text").isNotNull()).select(
        "file_name",
        F.when(field_count > width, TOO_MANY).otherwise(TOO_FEW).alias("verdict"),
        field_count.alias("fields"),
        F.col("field_0").alias("first_field"),
        "raw_text",
    )
    accepted = (joined_df if with_file_name else data_df).where(
        F.col("raw_text").isNull()
    )
    return CsvRecords(accepted.drop("file", "raw_text"), rejected)


def _parse_fragments(
    spark: SparkSession, location: Paths, width: int, is_latin: bool
) -> DataFrame:
    """Parse single-block records into `record` and keep cross-block fragments as `text`."""
    ship_package(spark)
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").cast("binary").alias("line"),
    )
    raw = F.col("raw")
    text = F.col("text")
    is_complete = F.col("begun_in") == NO_CONTINUATION
    decoded = (
        F.decode(raw, "ISO-8859-1")
        if is_latin
        else F.make_valid_utf8(raw.cast("string"))
    )
    parsed_cols = {
        "record": F.when(is_complete, _parse_record(text, width)),
        "text": F.when(~is_complete, text),
    }
    for _ in range(MAX_ATTEMPTS):
        # Safe to broadcast: one row per input block, which the driver already lists.
        block_starts = F.broadcast(_resolve_block_starts(lines, location))
        observation = Observation()
        fragments = materialize(
            lines.join(block_starts, ["file", "block", "length"], "left")
            .mapInArrow(_join_lines, FRAGMENT_SCHEMA)
            .observe(
                observation,
                F.count_if(F.col("begun_in").isNull()).alias("unknown_blocks"),
            )
            .withColumn("text", decoded)
            .withColumns(parsed_cols)
            .drop("raw")
        )
        # File splits depend on the core count, so losing an executor can shift them between passes.
        if not observation.get["unknown_blocks"]:
            return fragments
    raise OSError(f"{location} keeps changing while it is read")


def _resolve_block_starts(lines: DataFrame, location: Paths) -> DataFrame:
    """Compute `begun_in` for each block: the starting block of the record it continues.

    Blocks that start on a record boundary get `NO_CONTINUATION`.
    """
    line_with_quote = F.when(F.contains("line", F.lit(b'"')), F.col("line"))
    transitions = lines.withColumn("line", line_with_quote).mapInArrow(
        _scan_quote_states, QUOTE_STATE_SCHEMA
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves, flips or resets the quote state, so count parity from the last reset.
    reset_offset = F.when(opens == stays_open, opens.cast("long") - F.col("flips"))
    parity = F.zeroifnull(
        F.last(reset_offset, ignorenulls=True).over(preceding_window)
    ) + F.col("flips")
    is_spanned = F.col("inside") & F.col("never_closes")
    begun_in = F.max(F.when(~is_spanned, F.col("block"))).over(preceding_window)
    record_window = Window.partitionBy("file", "begun_in")
    longest_span = F.max(F.struct("swallowed", "begun_in")).alias("longest")
    block_starts = materialize(
        transitions.withColumn(
            "flips", F.count_if(opens & ~stays_open).over(preceding_window)
        )
        .withColumn("inside", parity % 2 == 1)
        .withColumn(
            "begun_in", F.when(F.col("inside"), begun_in).otherwise(NO_CONTINUATION)
        )
        .withColumn(
            "swallowed", F.sum(F.when(is_spanned, F.col("length"))).over(record_window)
        )
        .observe(observation := Observation(), longest_span)
        .select("file", "block", "length", "begun_in")
    )
    spanned_bytes, offset = observation.get["longest"]
    if (spanned_bytes or 0) > LONGEST_RECORD:
        raise MalformedRecordsError(
            f"{location} opens a quote after byte {offset} and doesn't close it"
        )
    return block_starts


def _reassemble_fragments(pieces: DataFrame, width: int) -> DataFrame:
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    return (
        pieces.groupBy("file", "begun_in")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_texts, "\n").alias("text"),
        )
        .select("file", "is_header", _parse_record(F.col("text"), width))
    )


def _parse_record(text: Column, width: int) -> Column:
    """Parse a record into a struct, populating raw_text if the field count isn't `width`."""
    schema = "".join(f"field_{i} string, " for i in range(width)) + "raw_text string"
    trimmed = F.when(text.endswith("\r"), F.rtrim(text, F.lit("\r"))).otherwise(text)
    return F.from_csv(
        trimmed, schema, {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "raw_text"}
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each block's metadata (all columns except line) and its lines in chunks."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("file", "block")
            )
            bounds = (pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1).tolist()
            yield from (
                batch[start:end]
                for start, end in zip([0, *bounds], [*bounds, len(batch)])
            )

    for block, chunks in groupby(
        split_batches(), lambda chunk: chunk[:1].drop_columns("line").to_pylist()
    ):
        yield block[0], (chunk["line"] for chunk in chunks)


def _ends_inside_quotes(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes, as a matrix with one row per initial state."""
    opens, stays_open = (
        pc.match_substring_regex(lines, pattern)
        .fill_null(default)
        .to_numpy(zero_copy_only=False)
        for pattern, default in (
            (OPENS_QUOTE_PATTERN, False),
            (STAYS_IN_QUOTE_PATTERN, True),
        )
    )
    flips = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    reset_offset = np.where(
        last_reset < 0, initial_states[:, None], (opens - flips)[last_reset]
    )
    return (reset_offset + flips) % 2 == 1


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, chunks in _iter_blocks(batches):
        states = np.array([False, True])
        never_closes = True
        for lines in chunks:
            end_states = _ends_inside_quotes(lines, states)
            states = end_states[:, -1]
            never_closes = never_closes and end_states[1].all()
        transition = {
            "opens": states[0],
            "stays_open": states[1],
            "never_closes": never_closes,
        }
        yield pa.RecordBatch.from_pylist([block | transition])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, chunks in _iter_blocks(batches):
        begun_in = block["begun_in"]
        is_header = block["block"] == 0
        if begun_in is None:
            yield _pieces(block, pa.array([b""]), None, False)
            continue
        in_quotes = begun_in != NO_CONTINUATION
        pending_lines = pa.array([], pa.binary())
        for lines in chunks:
            (ends_in_quotes,) = _ends_inside_quotes(lines, np.array([in_quotes]))
            offsets = np.append(
                0, np.flatnonzero(~ends_in_quotes) + 1 + len(pending_lines)
            )
            lines = pa.concat_arrays([pending_lines, lines])
            in_quotes = ends_in_quotes[-1]
            pending_lines = lines[offsets[-1] :]
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
            records = records.filter(
                pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
            )
            if len(records):
                yield _pieces(block, records[:1], begun_in, is_header)
                yield _pieces(block, records[1:], NO_CONTINUATION, False)
                begun_in, is_header = NO_CONTINUATION, False
        if in_quotes:
            fragment = pa.array([b"\n".join(pending_lines.to_pylist())])
            start_block = block["block"] if begun_in == NO_CONTINUATION else begun_in
            yield _pieces(block, fragment, start_block, is_header)


def _pieces(
    block: dict, raw: pa.Array, begun_in: int | None, is_header: bool
) -> pa.RecordBatch:
    metadata = block | {
        "begun_in": pa.scalar(begun_in, pa.int64()),
        "is_header": is_header,
    }
    columns = {name: pa.repeat(value, len(raw)) for name, value in metadata.items()}
    return pa.record_batch(columns | {"raw": raw})
