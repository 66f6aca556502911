"""Store a corpus as a single sequence of token ids in grammar-compressed shards.

`shards/` holds one Parquet row per shard: the serialised `Grammar`, and the ids and lengths of
the shard's documents. Each write task produces one part, a contiguous run of shards in `doc_id`
order. `parts/` records each part's offset in the full sequence. It is written last, so its
presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.llm.grammar import Grammar
from leadmill.llm.ragged import RaggedArray
from leadmill.llm.tasks import map_batches, sanitized_text
from leadmill.llm.token_ids import TextEncoder

SHARD_TEXT_BYTES = 2 << 20
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

SHARD_SCHEMA = (
    "part long, start_in_part long, n_tokens long, first_id long, last_id long, "
    "doc_ids array<long>, doc_lengths array<long>, grammar binary"
)
PART_SCHEMA = "part long, part_start long"

# Rows are large, so Parquet must check its buffer sizes after every row instead of every 100.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token store in the directory `location`."""

    spark: SparkSession
    location: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> None:
        """Encode each full text, append `end_id`, and write the ids in ascending `doc_id` order.

        A null or empty text is stored as just `end_id`, and a text longer than `shard_text_bytes`
        gets its own shard. Rows with a null `doc_id` are dropped; rows with a duplicate `doc_id`
        are all stored, ordered by text. Other columns are ignored, and empty input creates an
        empty store. Writing to an existing store raises an error.
        """
        sorted_docs = (
            docs.select(F.col("doc_id").cast("long"), sanitized_text())
            .where(F.col("doc_id").isNotNull())
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        shard_fn = partial(
            _make_shards, TextEncoder.load(tokenizer_path), end_id, shard_text_bytes
        )
        shards = map_batches(sorted_docs, shard_fn, SHARD_SCHEMA)
        shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{self.location}/shards"
        )
        # One row per write task, so the unpartitioned window stays small.
        part_sizes = (
            self._read("shards", SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.location}/parts"
        )

    def documents(
        self, first_id: int = LOWEST_ID, last_id: int = HIGHEST_ID
    ) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for an inclusive `doc_id` range, by default all.

        `start` is the document's token offset in the store. `ids` holds little-endian unsigned
        32-bit integers, including the end id.
        """
        overlaps_range = (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
        shards = (
            self._shards()
            .where(overlaps_range)
            .select("start", "doc_ids", "doc_lengths", "grammar")
        )
        read_fn = partial(_read_documents, first_id, last_id)
        return map_batches(
            shards, read_fn, "doc_id long, start long, n_tokens long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the ids at offsets [start, stop), as a (start, ids) row per overlapping shard."""
        overlaps_range = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        shards = (
            self._shards().where(overlaps_range).select("start", "n_tokens", "grammar")
        )
        return map_batches(
            shards, partial(_read_span, start, stop), "start long, ids binary"
        )

    def _shards(self) -> DataFrame:
        shards = self._read("shards", SHARD_SCHEMA).join(
            self._read("parts", PART_SCHEMA), "part"
        )
        return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")


def _make_shards(
    encoder: TextEncoder,
    end_id: int,
    shard_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs, ids in encoder.encode(batches, shard_text_bytes):
        sequence = np.insert(ids.values, ids.offsets[1:], end_id)
        doc_ids = docs["doc_id"].to_numpy()
        shard = {
            "part": TaskContext.get().partitionId(),
            "start_in_part": offset,
            "n_tokens": len(sequence),
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "doc_ids": doc_ids,
            "doc_lengths": ids.lengths() + 1,
            "grammar": Grammar.compress(sequence).to_bytes(),
        }
        yield pa.RecordBatch.from_pylist([shard])
        offset += len(sequence)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(shard["grammar"])


def _read_documents(
    first_id: int, last_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shards(batches):
        doc_ids = np.array(shard["doc_ids"])
        start = doc_ids.searchsorted(first_id)
        stop = doc_ids.searchsorted(last_id, "right")
        offsets = np.cumsum([0, *shard["doc_lengths"]])[start : stop + 1]
        ids = RaggedArray(
            grammar.extract(offsets[0], offsets[-1]).astype("<u4"), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": ids.lengths(),
                "ids": ids.to_binary(),
            }
        )


def _read_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shards(batches):
        offset = max(start - shard["start"], 0)
        ids = grammar.extract(
            offset, min(stop - shard["start"], shard["n_tokens"])
        ).astype("<u4")
        yield pa.record_batch(
            {"start": [shard["start"] + offset], "ids": [ids.tobytes()]}
        )
