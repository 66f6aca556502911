"""Hard-delete rows by key from all Parquet files in a directory, including older table versions.

Each affected file is rewritten without the deleted rows, preserving its name and row order. No
path is removed, so commits, partitions and buckets all stay valid.

Only the key columns are joined, producing a deletion vector (a bitmap of row positions) per file.
One task then filters each file against its bitmap, so full rows are never shuffled or sorted,
regardless of the number of keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join
from leadmill.sources import files

# Rewrite files in batches to limit the number of 64-bit bitmap words that are broadcast.
FILES_AT_ONCE = 5000
WORDS_AT_ONCE = 1 << 19
MAX_CONCURRENT_RENAMES = 8
RECURSIVE_PARQUET_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}

# With these settings, each task reads exactly one whole file and preserves row order on write.
FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(1 << 40),
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str(1 << 30),
    "spark.sql.files.maxRecordsPerFile": "0",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def scrub(folder: str, doomed: DataFrame) -> None:
    """Delete the rows matching any of the distinct keys in `doomed`.

    The files must share a schema and must not be modified concurrently. Files without matching
    rows are left untouched, so a rerun after an interruption does only the remaining work.
    """
    spark = doomed.sparkSession
    key_cols = doomed.columns
    if not files.exists(spark, folder):
        return
    keys_df = spark.read.schema(doomed.schema).parquet(
        folder, **RECURSIVE_PARQUET_OPTIONS
    )
    first_rows = keys_df.where(F.col("_metadata.row_index") == 0)
    uris = first_rows.select(_source_file_hash(), "_metadata.file_path")
    with files.scratch_scope():
        matches = lookup_join(
            keys_df.select(*key_cols, _source_file_hash(), *_place()),
            doomed,
            key_cols,
            "left_semi",
        )
        bitmap_path = f"{files.scratch_folder(spark, 'marks')}/marks"
        bitmaps = matches.groupBy("origin", "_word").agg(
            F.bit_or("_bit").alias("_bits")
        )
        bitmaps.write.parquet(bitmap_path)
        word_counts = (
            spark.read.schema(bitmaps.schema)
            .parquet(bitmap_path)
            .groupBy("origin")
            .count()
        )
        # Safe to collect: one row per file, and the driver already holds the file listing.
        for file_batch in _iter_file_batches(
            word_counts.join(uris, "origin", "left").collect()
        ):
            reader = _create_file_per_task_session(spark).read
            # Stage inside `folder` so that later runs also scrub files left by a crashed run.
            with files.draft_folder(spark, folder) as staging_dir:
                df = reader.parquet(folder, **RECURSIVE_PARQUET_OPTIONS)
                _rewrite_files(
                    df,
                    file_batch,
                    reader.schema(bitmaps.schema).parquet(bitmap_path),
                    staging_dir,
                )


def _source_file_hash() -> Column:
    return F.xxhash64("_metadata.file_path").alias("origin")


def _place() -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a row's position in its file."""
    word = "_metadata.row_index div 64"
    mask = "shiftleft(1L, int(_metadata.row_index % 64))"
    return F.expr(word).alias("_word"), F.expr(mask).alias("_bit")


def _iter_file_batches(
    affected_files: Iterable[Row],
) -> Iterator[list[tuple[int, str]]]:
    batch, total_words = [], 0
    for file_hash, word_count, uri in affected_files:
        if batch and (
            len(batch) == FILES_AT_ONCE or total_words + word_count > WORDS_AT_ONCE
        ):
            yield batch
            batch, total_words = [], 0
        batch.append((file_hash, uri))
        total_words += word_count
    if batch:
        yield batch


def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Copy `spark`'s config to a new session with `FILE_PER_TASK_CONF`, isolating other jobs."""
    session = spark.newSession()
    overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (overrides | FILE_PER_TASK_CONF).items():
        session.conf.set(key, value)
    return session


def _rewrite_files(
    df: DataFrame,
    file_batch: list[tuple[int, str]],
    bitmaps: DataFrame,
    staging_dir: str,
) -> None:
    spark, (file_hashes, uris) = df.sparkSession, zip(*file_batch)
    retained_df = (
        df.where(F.col("_metadata.file_path").isin(*uris))
        .select("*", _source_file_hash(), *_place())
        .join(
            F.broadcast(bitmaps.where(F.col("origin").isin(*file_hashes))),
            ["origin", "_word"],
            "left",
        )
        .where(F.zeroifnull("_bits").bitwiseAND(F.col("_bit")) == 0)
    )
    retained_df.select(*df.columns, "origin").write.parquet(
        f"{staging_dir}/kept", partitionBy="origin"
    )
    df.limit(0).write.parquet(f"{staging_dir}/empty")
    empty_parquet = files.read_bytes(
        spark, _find_data_file(spark, f"{staging_dir}/empty")
    )

    def replace_file(file_hash: int, uri: str) -> None:
        partition_dir = f"{staging_dir}/kept/origin={file_hash}"
        if not files.exists(spark, partition_dir):
            files.create(spark, f"{partition_dir}/empty.parquet", empty_parquet)
        files.replace_content(
            spark, unquote(uri), _find_data_file(spark, partition_dir)
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(replace_file, file_hashes, uris))


def _find_data_file(spark: SparkSession, folder: str) -> str:
    (name,) = (
        name for name in files.list_names(spark, folder) if name.endswith(".parquet")
    )
    return f"{folder}/{name}"
