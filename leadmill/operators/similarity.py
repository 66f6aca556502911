"""Edit-distance similarity self-join that uses lossless blocking to avoid comparing all pairs.

The alphabet is partitioned into 2d + 1 character classes. An edit involves at most two characters,
so two strings within d edits have identical subsequences for at least one class. Each record is
therefore assigned to one block per class, keyed by that subsequence, and no match is missed.
The characters outside the class are also within d edits, so an oversized block is split further
in the same way, by each text field in turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join, skew_join
from leadmill.sources.files import materialize

# Letters are ordered by English frequency, so round-robin assignment gives balanced classes.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz0123456789"

# Blocks with more records than this are split again, up to SPLITS_PER_FIELD times for each field.
# Blocks that remain oversized hold near-identical records and are compared exhaustively.
MAX_BLOCK_SIZE = 512
SPLITS_PER_FIELD = 2


def normalize_text(text: Column | str) -> Column:
    """Keep only ASCII letters and digits and lowercase them, as `find_similar_pairs` expects."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def find_similar_pairs(
    records: DataFrame,
    id_col: str,
    group_col: str,
    fields: Sequence[str],
    max_edits: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find all pairs with the same `group_col` value and every field within `max_edits` edits.

    Returns id_a < id_b and the Levenshtein distance `<field>_distance` of each field. Records
    should be deduplicated first, since splitting a block cannot separate exact duplicates.
    """
    key = [group_col, "block"]
    pending = records.select(
        group_col,
        F.lit(0).alias("block"),
        F.col(id_col).alias("id"),
        *fields,
        *(_character_bitmask(field).alias(f"{field}_set") for field in fields),
    )
    splits = [
        (field, split_round)
        for split_round in range(SPLITS_PER_FIELD)
        for field in fields
    ]
    final_blocks = []
    for field, split_round in splits:
        blocking_keys = [
            F.xxhash64(
                "block",
                F.lit(class_index),
                F.regexp_replace(field, f"[^{characters}]+", ""),
            )
            for class_index, characters in enumerate(
                _partition_alphabet(2 * max_edits + 1, split_round)
            )
        ]
        members = pending.withColumn("block", F.explode(F.array(*blocking_keys)))
        block_sizes = members.groupBy(*key).count().where(F.col("count") > 1)
        members = materialize(lookup_join(members, block_sizes, key))
        final_blocks.append(
            members.where(F.col("count") <= max_block_size).drop("count")
        )
        pending = members.where(F.col("count") > max_block_size).drop("count")
        if pending.isEmpty():
            break
    return _compare_within_blocks(
        reduce(DataFrame.unionByName, final_blocks, pending), key, fields, max_edits
    )


def _partition_alphabet(num_classes: int, split_round: int) -> list[str]:
    """Split the alphabet into classes; each `split_round` groups the characters differently."""
    classes = [""] * num_classes
    for index, character in enumerate(ALPHABET):
        classes[
            (index + split_round * (index // num_classes)) % num_classes
        ] += character
    return classes


def _character_bitmask(field: str) -> Column:
    """Return a bitmask of the alphabet characters present in `field`."""
    bits = (
        f"if(contains({field}, '{ch}'), {1 << bit}L, 0L)"
        for bit, ch in enumerate(ALPHABET)
    )
    return F.expr(" | ".join(bits))


def _compare_within_blocks(
    members: DataFrame, key: list[str], fields: Sequence[str], max_edits: int
) -> DataFrame:
    def with_suffix(suffix: str) -> DataFrame:
        non_key_cols = [name for name in members.columns if name not in key]
        return members.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in non_key_cols}
        )

    # An edit flips at most two bits of the character bitmask, which cheaply prunes most pairs.
    bitmask_checks = [
        F.bit_count(F.col(f"{field}_set_a").bitwiseXOR(F.col(f"{field}_set_b")))
        <= 2 * max_edits
        for field in fields
    ]
    # With a threshold, levenshtein runs in linear time and returns -1 for larger distances.
    distances = {
        f"{field}_distance": F.levenshtein(f"{field}_a", f"{field}_b", max_edits)
        for field in fields
    }
    distance_checks = [distance >= 0 for distance in distances.values()]
    is_match = F.when(
        reduce(and_, bitmask_checks, F.col("id_a") < F.col("id_b")),
        reduce(and_, distance_checks),
    )
    matches = skew_join(with_suffix("a"), with_suffix("b"), key).where(is_match)
    return matches.withColumns(distances).select("id_a", "id_b", *distances).distinct()
