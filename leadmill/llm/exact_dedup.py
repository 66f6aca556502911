"""Exact deduplication of an append-only document directory using stateful streaming.

Each incoming document is recorded in a ledger as (digest, id, file). An aggregation keyed by digest
keeps its state in RocksDB with no expiry. For each digest it stores the row count, the id to keep,
and the id and file of the first row seen (the `witness` column). When a row matches a known
digest, both texts are read from their source files and compared byte by byte, so a hash collision
never produces a false duplicate. Executors run only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadmill.llm.selection import keep_one_per_group, join_texts
from leadmill.operators.sizing import is_full_table_scan
from leadmill.sources import files

DOCUMENT_SCHEMA = "doc_id long, text string"
LEDGER_SCHEMA = "digest binary, doc_id long, file string"
DIGEST_MATCH_SCHEMA = (
    "digest binary, keep_id long, group_size long, witness_id long, collided boolean"
)

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Otherwise each partition's RocksDB instance stays open off-heap after the stream stops.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# If a batch's digest matches span more files than this, skip file pruning and scan all files.
MAX_NAMED_FILES = 1000


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of `content` as a binary column."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `DedupStream.decisions` for `docs`, using a temporary stream in scratch space."""
    spark = docs.sparkSession
    stream = DedupStream(
        spark, _ensure_parquet_path(docs), files.scratch_folder(spark, "dedup")
    )
    stream.catch_up()
    return stream.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the largest id. Rows with a null id are all kept."""
    return keep_one_per_group(
        docs, find_exact_duplicates(docs).where(F.col("group_size") > 1)
    )


@dataclass(frozen=True)
class DedupStream:
    """Incrementally deduplicates `source`, a Parquet file or append-only directory.

    All state needed to resume between runs or recover from a crash is stored in `state_dir`. Each
    micro-batch reads at most `bytes_per_batch` bytes of input files.
    """

    spark: SparkSession
    source: str
    state_dir: str
    bytes_per_batch: int = 1 << 40
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Ingest all files not processed by earlier calls, then return."""
        # Use a glob pattern so that the source can also be a single file.
        parent_dir, _, basename = self.source.rstrip("/").rpartition("/")
        fingerprints = (
            self._arrivals(f"{parent_dir}/{{{basename}}}", DOCUMENT_SCHEMA)
            .where(F.col("doc_id").isNotNull())
            .select(
                self.digest(_text_as_binary()).alias("digest"),
                "doc_id",
                F.col("_metadata.file_path").alias("file"),
            )
        )
        self._run(
            fingerprints.writeStream.format("parquet").option("path", self._ledger),
            "ledger",
        )

        ledger_stream = self._arrivals(self._ledger, LEDGER_SCHEMA)
        # This is the micro-batch timestamp, which stays the same when the batch is replayed.
        timestamped = ledger_stream.withColumn("seen_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.min(F.struct("seen_at", "doc_id", "file")).alias("witness"),
        )
        combined = state.unionByName(ledger_stream, allowMissingColumns=True)
        self._run(
            combined.writeStream.outputMode("update").foreachBatch(self._check_hits),
            "state",
        )

    def decisions(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row ingested so far.

        Texts of any length are compared byte by byte, and null is treated as empty. The largest id
        in each duplicate group is kept. A repeated row is returned and counted once per occurrence,
        with the same decision. Rows with a null id are excluded, and other columns are ignored.
        """
        # A clock rollback can change the first-seen row, in which case not all rows were compared.
        is_unverified = F.bool_or("collided") | (
            F.min("witness_id") != F.max("witness_id")
        )
        groups = files.materialize(
            self._stored(self._hits, DIGEST_MATCH_SCHEMA)
            .groupBy("digest")
            .agg(
                F.max("keep_id").alias("keep_id"),
                F.max("group_size").alias("group_size"),
                is_unverified.alias("unproven"),
            )
        )
        # Both join sides are plain file scans, so AQE can split the partition of a skewed digest.
        rows = self._stored(self._ledger, LEDGER_SCHEMA).join(groups, "digest", "left")
        if not groups.where("unproven").isEmpty():
            regrouped = self._group_by_content(rows.where("unproven"))
            verified = rows.where(~F.col("unproven").eqNullSafe(True))
            rows = verified.unionByName(regrouped, allowMissingColumns=True)
        keep_id = F.coalesce("keep_id", "doc_id")
        return rows.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    @property
    def _ledger(self) -> str:
        return f"{self.state_dir}/ledger"

    @property
    def _hits(self) -> str:
        return f"{self.state_dir}/hits"

    def _check_hits(self, batch: DataFrame, _batch_id: int) -> None:
        """Verify and log a batch's digest matches. Replays append identical, harmless entries."""
        with files.scratch_scope():
            # AQE is disabled in the stream's session, so re-read the batch in the main session.
            staging_dir = files.scratch_folder(self.spark, "batch")
            batch.write.mode("append").parquet(staging_dir)
            rows = self.spark.read.schema(batch.schema).parquet(staging_dir)
            matches = rows.where(F.col("group_size") > 1)
            new_rows = rows.where(F.col("group_size").isNull()).select(
                "digest", "doc_id", "file"
            )
            comparisons = files.materialize(
                _build_salted_comparisons(new_rows, matches)
            )
            # Copies within a file are aggregated map-side, then shuffled by that file's salt.
            collision_flags = (
                self._fetch(comparisons)
                .groupBy("digest", "salt")
                .agg((F.min("content") != F.max("content")).alias("collided"))
            )
            first_seen_id = F.col("witness.doc_id").alias("witness_id")
            entries = matches.select("digest", "keep_id", "group_size", first_seen_id)
            entries.join(collision_flags, "digest").write.mode("append").parquet(
                self._hits
            )

    def _fetch(self, ledger_rows: DataFrame) -> DataFrame:
        """Replace `file` in materialized ledger rows with the `content` read from the source."""
        file_rows = ledger_rows.select("file").distinct().take(MAX_NAMED_FILES + 1)
        docs = self.spark.read.schema(DOCUMENT_SCHEMA).parquet(
            self.source, recursiveFileLookup=True
        )
        if len(file_rows) <= MAX_NAMED_FILES:
            docs = docs.where(
                F.col("_metadata.file_path").isin([row.file for row in file_rows])
            )
        return (
            join_texts(ledger_rows.drop("file").distinct(), docs)
            .where(self.digest(_text_as_binary()) == F.col("digest"))
            .withColumn("content", _text_as_binary())
            .drop("text")
        )

    def _group_by_content(self, ledger_rows: DataFrame) -> DataFrame:
        ledger_rows = files.materialize(ledger_rows.select("digest", "doc_id", "file"))
        rows = files.materialize(self._fetch(ledger_rows))
        groups = rows.groupBy("content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return rows.join(files.materialize(groups), "content").drop("content")

    def _arrivals(self, location: str, schema: str) -> DataFrame:
        return (
            self.spark.readStream.schema(schema)
            # By default, Spark ignores files more than a week older than the newest one.
            .options(
                maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
            ).parquet(location, recursiveFileLookup=True)
        )

    def _stored(self, location: str, schema: str) -> DataFrame:
        existing_paths = [location] if files.exists(self.spark, location) else []
        return self.spark.read.schema(schema).parquet(*existing_paths)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.state_dir}/checkpoints/{name}"
        )
        # A streaming query copies the session config on start, so it can be restored right after.
        original_config = {
            key: self.spark.conf.get(key, None) for key in STATE_STORE_CONFIG
        }
        try:
            self._configure(STATE_STORE_CONFIG)
            query = writer.trigger(availableNow=True).start()
        finally:
            self._configure(original_config)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _configure(self, config: dict[str, str | None]) -> None:
        for key, value in config.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)


def _build_salted_comparisons(new_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Salt the new rows of each matched digest and replicate its first-seen row to every salt.

    The salt count grows with the square root of the group size, which keeps both the number of
    salts and the rows per salt small.
    """
    salted = matches.select(
        "digest", "witness", F.ceil(F.sqrt("group_size") / 8).alias("salts")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return (
        new_rows.join(salted.drop("witness"), "digest")
        .select(
            "digest",
            "doc_id",
            "file",
            F.pmod(F.xxhash64("file"), "salts").alias("salt"),
        )
        .union(
            salted.select("digest", "witness.doc_id", "witness.file", exploded_salts)
        )
    )


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _ensure_parquet_path(docs: DataFrame) -> str:
    """Return a Parquet path containing `docs`: its source path if reusable, else a scratch copy."""
    spark = docs.sparkSession
    paths = docs.inputFiles()
    source_paths = (
        set(paths) if len(paths) == 1 else {path.rpartition("/")[0] for path in paths}
    )
    has_simple_paths = all(re.fullmatch(r"[\w:/.-]+\.parquet", path) for path in paths)
    if len(source_paths) == 1 and has_simple_paths and is_full_table_scan(docs):
        (source_path,) = source_paths
        source_files = (
            spark.read.schema(DOCUMENT_SCHEMA)
            .parquet(source_path, recursiveFileLookup=True)
            .inputFiles()
        )
        if sorted(source_files) == sorted(paths):
            return source_path
    staging_dir = files.scratch_folder(spark, "documents")
    docs.select(F.col("doc_id").cast("long"), "text").write.mode("append").parquet(
        staging_dir
    )
    return staging_dir
