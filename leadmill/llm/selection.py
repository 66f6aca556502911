"""Sample and filter documents by id while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.sources.files import materialize

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of ids. Ids
# that share a bit with a target id are false positives, which a regular join then resolves.
BLOOM_FILTER_WORDS = 1 << 20


def assign_fold(n_folds: int) -> Column:
    """Return a document's validation fold: the CRC-32 of its id as a string, modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def in_hash_sample(id_column: str, limit: int, total: Column | int) -> Column:
    """Match about `2 * limit` of `total` ids by hash, bounding the input to a later limit."""
    return (
        F.pmod(F.xxhash64(id_column), F.greatest(F.lit(total), F.lit(1)))
        < 2 * limit + 50
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for a hash sample of up to `max_rows` of `labels` (doc_id, label).

    Null ids and labels are ignored. A document with multiple labels gets the highest one.
    """
    labels = labels.dropna(subset=["doc_id", "label"])
    sampled_labels = (
        labels.where(in_hash_sample("doc_id", max_rows, labels.count()))
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` from `docs` onto `df` by `doc_id`. `df` is evaluated twice."""
    return df.join(
        _bloom_filter_join(docs.select("doc_id", "text"), df, "left_semi"), "doc_id"
    )


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate to one row per group in `members` (doc_id, keep_id), keeping ungrouped rows."""
    members = materialize(members.select("doc_id", "keep_id"))
    duplicates = members.where(F.col("doc_id") != F.col("keep_id"))
    candidates = _bloom_filter_join(docs, members, "left_semi")
    retained = candidates.join(
        duplicates, candidates["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return _bloom_filter_join(docs, members, "left_anti").union(
        retained.dropDuplicates(["doc_id"])
    )


def _bloom_filter_join(docs: DataFrame, target_ids: DataFrame, how: str) -> DataFrame:
    def word_index(df: DataFrame) -> Column:
        return F.pmod(F.shiftright(df["doc_id"], 6), F.lit(BLOOM_FILTER_WORDS))

    def bit_mask(df: DataFrame) -> Column:
        bit_index = df["doc_id"].bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    bloom_filter = target_ids.groupBy(word_index(target_ids).alias("word")).agg(
        F.bit_or(bit_mask(target_ids)).alias("bits")
    )
    might_contain = (word_index(docs) == bloom_filter["word"]) & (
        bit_mask(docs).bitwiseAND(bloom_filter["bits"]) != 0
    )
    return docs.join(F.broadcast(bloom_filter), might_contain, how)
