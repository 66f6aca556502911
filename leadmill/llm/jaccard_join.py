"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, represented by its lowest id. Two
classes are a candidate pair if their adaptive prefixes share enough tokens, and candidates are
verified against the actual text.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, lru_cache, partial
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.llm.prefixes import (
    PARITY_WORDS,
    split_shingle_words,
    compute_signatures,
    text_bytes,
)
from leadmill.llm.selection import keep_one_per_group, join_texts
from leadmill.llm.tasks import map_batches
from leadmill.llm.words import iter_items
from leadmill.operators.components import connected_components
from leadmill.operators.skew import lookup_join, skew_join, ensure_repeatable
from leadmill.sources.files import materialize

# Only hubs probe while the prefix join would produce more than this many rows per index entry.
ROWS_PER_ENTRY = 2

ENTRY_COLUMNS = (
    "doc_id",
    "component",
    "n_shingles",
    "matches",
    "position",
    "parities",
    "probes",
)


class JaccardJoin:
    """A similarity self-join of `docs` (doc_id, text). The constructor reads and indexes all texts.

    Each full text is split into words on ASCII whitespace, with A-Z lower-cased. Its shingle set
    holds the distinct runs of `width` words, or the whole word sequence of a shorter text. Two
    documents are linked if their Jaccard similarity is at least `threshold`, compared in integer
    arithmetic so that exact ties are included. A text that is null or has no words has an empty
    set and is never linked.

    Rows with a null id are dropped, repeated rows count as exact duplicates, other columns are
    ignored, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Need a width of at least 1 and a threshold above 0, up to 1"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator()
        self._docs = ensure_repeatable(
            docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
        )
        self._signatures = materialize(
            compute_signatures(self._docs, width, self._threshold)
        )
        # A document with no shared token in its prefix has no duplicates or links.
        class_columns = ("n_shingles", "matches", "unshared", "prefix", "parities")
        self._classes = materialize(
            self._signatures.where(F.size("prefix") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(F.first(c).alias(c) for c in class_columns),
            )
        )

    def members(self) -> DataFrame:
        """Return (doc_id, n_shingles, class_id) for every document."""
        classes = self._classes.select("digest", F.col("doc_id").alias("class_id"))
        return self._per_document(classes, "class_id")

    def links(self) -> DataFrame:
        """Return (a, b, similarity) for every pair of linked classes, with the lower id first.

        The output is quadratic in the number of near-duplicates of a text; `components` avoids
        computing all of these links.
        """
        candidates = self._candidates(self._entries().withColumn("probes", F.lit(True)))
        return self._verify(candidates).select("a", "b", "similarity")

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other rows each row is linked to.

        Exact duplicates are included, but are counted from the class size instead of being paired.
        """
        members = materialize(self.members())
        class_sizes = materialize(
            members.groupBy("class_id").agg(F.count("*").alias("size"))
        )
        symmetric_links = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (class_id, partner)"
        )
        neighbour_sizes = lookup_join(
            materialize(symmetric_links), class_sizes.toDF("partner", "size"), "partner"
        )
        counts = (
            neighbour_sizes.select(class_sizes.columns)
            .union(class_sizes)
            .groupBy("class_id")
            .agg((F.sum("size") - 1).alias("n_links"))
        )
        members_with_counts = lookup_join(members, materialize(counts), "class_id")
        return members_with_counts.select(*members.columns, "n_links")

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) for every document.

        `component_id` is the lowest id in the document's connected component.

        Documents already known to be connected aren't compared. At first only hubs, the most
        representative documents for each token, probe the index, which connects a cluster of
        near-duplicates at a cost linear in its size. All candidate pairs that still span different
        components are then verified, so the result matches that of the full join.
        """
        entries = self._entries()
        labels = self._classes.select("digest", F.col("doc_id").alias("component"))
        row_budget, prev_pending = None, inf
        while True:
            token_stats = materialize(_find_unresolved_tokens(entries))
            n_entries, pending = token_stats.agg(
                F.sum("entries"), F.sum("pending")
            ).first()
            if not n_entries:
                break
            row_budget = row_budget or ROWS_PER_ENTRY * n_entries
            is_last_round = pending <= row_budget or pending > 0.75 * prev_pending
            entries = materialize(entries.join(token_stats.drop("pending"), "token"))
            entries = (
                _mark_remaining_probes(entries)
                if is_last_round
                else _mark_hub_probes(entries)
            )
            merged = self._connect(self._verify(self._candidates(entries)))
            labels = materialize(_relabel_components(labels, merged))
            if is_last_round:
                break
            remaining = entries.where(~F.col("probes")).drop(
                "probes", "entries", "largest", "hub"
            )
            entries = materialize(_relabel_components(remaining, merged))
            prev_pending = pending
        return self._per_document(labels.toDF("digest", "component_id"), "component_id")

    def _per_document(self, labels_by_digest: DataFrame, label_col: str) -> DataFrame:
        docs = self._signatures.select("doc_id", "n_shingles", "digest")
        return lookup_join(docs, labels_by_digest, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce(label_col, "doc_id").alias(label_col)
        )

    def _entries(self) -> DataFrame:
        """Return the inverted index, with one row per class and shared prefix token."""
        return self._classes.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).select(
            "token",
            "doc_id",
            F.col("doc_id").alias("component"),
            "n_shingles",
            "matches",
            (F.col("unshared") + F.col("place")).alias("position"),
            "unshared",
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return cross-component pairs that include a probe and share enough prefix tokens."""

        def prefix_columns(df: DataFrame, side: str) -> DataFrame:
            return df.select(
                "token", *(F.col(c).alias(f"{side}_{c}") for c in ENTRY_COLUMNS)
            )

        x, y = ({c: F.col(f"{side}_{c}") for c in ENTRY_COLUMNS} for side in "xy")
        required_matches = F.least(x["matches"], y["matches"])
        # Upper bound on the overlap, if this is among the first `required_matches` common tokens.
        suffix_length = F.least(
            x["n_shingles"] - x["position"], y["n_shingles"] - y["position"]
        )
        max_overlap = F.least(
            suffix_length + required_matches - 1, x["n_shingles"], y["n_shingles"]
        )
        total_size = x["n_shingles"] + y["n_shingles"]
        parity_diffs = (
            x["parities"][i].bitwiseXOR(y["parities"][i]) for i in range(PARITY_WORDS)
        )

        def meets_threshold(n_differences: Column) -> Column:
            numerator, denominator = self._threshold.as_integer_ratio()
            return n_differences.cast("long") * (
                denominator + numerator
            ) <= total_size * (denominator - numerator)

        entries = materialize(
            entries.join(self._classes.select("doc_id", "parities"), "doc_id")
        )
        endpoints = [
            F.struct(cols["doc_id"].alias("id"), cols["component"].alias("of"))
            for cols in (x, y)
        ]
        return materialize(
            skew_join(
                prefix_columns(entries.where("probes"), "x"),
                prefix_columns(entries, "y"),
                "token",
            )
            .where(x["component"] != y["component"])
            .where(~y["probes"] | (x["doc_id"] < y["doc_id"]))
            .where(
                meets_threshold(total_size - 2 * max_overlap)
                & meets_threshold(sum(map(F.bit_count, parity_diffs)))
            )
            .withColumns(
                {
                    "a": F.least(*endpoints),
                    "b": F.greatest(*endpoints),
                    "needed": required_matches,
                }
            )
            .groupBy("a", "b", "needed")
            .count()
            .where(F.col("count") >= F.col("needed"))
            .selectExpr(
                "a.id AS a", "b.id AS b", "a.of AS a_component", "b.of AS b_component"
            )
        )

    @cached_property
    def _texts(self) -> DataFrame:
        texts = join_texts(self._classes.select("doc_id"), self._docs).dropDuplicates(
            ["doc_id"]
        )
        return materialize(texts.select("doc_id", text_bytes("text").alias("text")))

    def _verify(self, candidates: DataFrame) -> DataFrame:
        for side in "ab":
            candidates = lookup_join(
                candidates, self._texts.toDF(side, f"{side}_text"), side
            )
        batch_fn = partial(_filter_similar_pairs, self._width, self._threshold)
        schema = "a long, b long, a_component long, b_component long, similarity double"
        return map_batches(candidates, batch_fn, schema)

    @staticmethod
    def _connect(links: DataFrame) -> DataFrame:
        merged = connected_components(
            links.select("a_component", "b_component").toDF("a", "b")
        )
        return materialize(
            merged.select("node", "component").toDF("component", "merged")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the lowest id from each `JaccardJoin` component.

    All rows with a null id are kept, as are distinct documents with no words.
    """
    components = materialize(JaccardJoin(docs, width, threshold).components())
    duplicate_groups = materialize(
        components.groupBy("component_id").count().where(F.col("count") > 1)
    )
    members = lookup_join(components, duplicate_groups, "component_id", "left_semi")
    return keep_one_per_group(
        docs, members.withColumnRenamed("component_id", "keep_id")
    )


def _find_unresolved_tokens(entries: DataFrame) -> DataFrame:
    """Return the tokens that span multiple components, each with its largest component and hub.

    `pending` is an upper bound on the number of rows produced by joining a token's entries.
    """
    hub_sort_key = F.struct("position", "unshared", "doc_id")
    component_stats = entries.groupBy("token", "component").agg(
        F.count("*").alias("size"), F.min(hub_sort_key).alias("hub")
    )
    n_entries = F.sum("size")
    n_outside_largest = F.sum("size") - F.max("size")
    return (
        component_stats.groupBy("token")
        .agg(
            n_entries.alias("entries"),
            (n_outside_largest.cast("double") * n_entries).alias("pending"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.min("hub")["doc_id"].alias("hub"),
        )
        .where(F.col("pending") > 0)
    )


def _mark_hub_probes(entries: DataFrame) -> DataFrame:
    """Mark all entries of a document as probes if it is the hub of its longest posting list."""
    hub = F.max(F.struct("entries", "hub"))["hub"]
    probe_flags = entries.groupBy("doc_id").agg(
        (hub == F.col("doc_id")).alias("probes")
    )
    return entries.join(probe_flags, "doc_id")


def _mark_remaining_probes(entries: DataFrame) -> DataFrame:
    """Mark entries outside their token's largest component as probes, which covers every pair."""
    return entries.withColumn("probes", F.col("component") != F.col("largest"))


def _relabel_components(df: DataFrame, merged: DataFrame) -> DataFrame:
    joined = lookup_join(df, merged, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )


def _filter_similar_pairs(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[bytes]:
        words = split_shingle_words(text, width)
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def jaccard_similarity(text_a: bytes, text_b: bytes) -> Fraction:
        overlap = len(get_shingles(text_a) & get_shingles(text_b))
        return Fraction(
            overlap,
            max(len(get_shingles(text_a)) + len(get_shingles(text_b)) - overlap, 1),
        )

    for pairs in batches:
        similarities = list(
            map(
                jaccard_similarity,
                iter_items(pairs["a_text"], 100),
                iter_items(pairs["b_text"], 100),
            )
        )
        links = pairs.select(["a", "b", "a_component", "b_component"])
        links = links.append_column(
            "similarity", pa.array(map(float, similarities), pa.float64())
        )
        yield links.filter([similarity >= threshold for similarity in similarities])
