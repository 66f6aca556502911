"""Text deobfuscation using a noisy-channel model.

Texts are split into spans, and a Viterbi search over each span's `lattice` finds the most likely
intended words under a character language model trained on the corpus.

The n-gram counts are stored in a Spark table, and the most frequent are sent to every task. Spans
that need other counts get them through a join, so results always match those of the full model.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from string import punctuation
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.llm.lattice import (
    HOMOGLYPHS,
    SIGN,
    GramCounts,
    Lattices,
    character_kinds,
    extract_word_grams,
)
from leadmill.llm.ragged import RaggedArray, mark_run_starts
from leadmill.llm.tasks import (
    ArrayStep,
    map_batches,
    map_column,
    slice_batches,
    repartition_if_small,
    get_text_sizes,
    sanitized_text,
)
from leadmill.llm.words import (
    CachedWordEncoder,
    iter_items,
    in_rows_of,
    group_into_lists,
    split_words,
    iter_tokenized_blocks,
)
from leadmill.operators.sizing import get_shuffle_partitions
from leadmill.operators.skew import lookup_join
from leadmill.sources.files import materialize

CLOSING_PUNCTUATION = ".,;:?\"')"

# Limits on the data sent to every task. The rest is joined, so these sizes never affect results.
HEAD_GRAMS = 200_000
FILTER_BITS = 1 << 25
SHARED_CORRECTION_BYTES = 4 << 20

# Temporary column for per-text corrections, used when there are too many to send to every task.
CORRECTIONS_COLUMN = f"corrections_{uuid4().hex}"
DECODED_SPAN_SCHEMA = pa.schema({"span": pa.string(), "words": pa.string()})

# Java regex for spans usable as training data: a single word or number (group 2) with no letter
# repeated three times in a row, optionally surrounded by symbols that are not homoglyphs.
IGNORED_CHARS_PATTERN = rf"[^\p{{L}}\p{{M}}\p{{N}}{re.escape(''.join(HOMOGLYPHS))}]*+"
UNOBFUSCATED_PATTERN = rf"^(?!.*(\p{{L}})\1\1){IGNORED_CHARS_PATTERN}([\p{{L}}\p{{M}}]++|\p{{N}}++){IGNORED_CHARS_PATTERN}$"


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated n-gram model of the characters within words.

    `grams` holds (gram, n) for every n-gram and is valid until the `scratch_scope` of the fit ends.
    `head` holds the most frequent n-grams. If there are more, `marks` is a single-hash Bloom filter
    over all n-grams, which avoids lookups for most unseen ones. `sought` lists the target terms
    that may be split across tokens: stems, and whole words marked by a trailing space.
    """

    grams: DataFrame
    head: GramCounts
    marks: np.ndarray | None
    sought: tuple[str, ...] = ()

    @classmethod
    def fit(cls, docs: DataFrame, head_grams: int = HEAD_GRAMS) -> CharacterModel:
        """Count the n-grams in all texts. The `head_grams` most frequent are sent to every task.

        The model describes intended spellings, so it trains only on unobfuscated words. Otherwise
        an obfuscation in the corpus would be learned as a valid spelling and never be restored.
        """
        texts = repartition_if_small(docs.select(sanitized_text()))
        spans = map_batches(texts, _count_spans, "span string, n long")
        words = F.regexp_extract_all("span", F.lit(UNOBFUSCATED_PATTERN), 2)
        counts = spans.groupBy("span").agg(F.sum("n").alias("n"))
        counts = counts.select(F.explode(words).alias("text"), "n")
        grams = map_batches(counts, _count_grams, "gram long, n long")
        grams = materialize(grams.groupBy("gram").agg(F.sum("n").alias("n")))
        top_grams = grams.orderBy(F.desc("n"), "gram").limit(head_grams + 1).toArrow()
        head = GramCounts(
            *(column.to_numpy()[:head_grams] for column in top_grams.columns)
        )
        return cls(
            grams,
            head,
            _build_gram_filter(grams) if len(top_grams) > head_grams else None,
        )

    @property
    def has_tail(self) -> bool:
        """Whether the model has n-grams that are not in `head`."""
        return self.marks is not None


class SpanSplitter:
    """Splits lowercased texts into spans, grouping tokens that may form a single word.

    Groups are runs of three or more single characters, or fragments of any length that may spell
    one of the `sought` terms. Lattice decoding decides whether they actually form a word.
    """

    def __init__(self, sought: Iterable[str] = ()) -> None:
        terms = pa.array(list(sought), pa.string())
        skeletons = _to_skeletons(terms)
        is_word = pc.ends_with(terms, " ")
        self._words = skeletons.filter(is_word)
        self._stems = skeletons.filter(pc.invert(is_word))
        self._stem_lengths = pc.utf8_length(self._stems).unique().to_pylist()
        prefixes = {
            skeleton[: n + 1]
            for skeleton in iter_items(skeletons)
            for n in range(len(skeleton))
        }
        self._beginnings = pa.array(list(prefixes), pa.string())
        self._longest = max(map(len, iter_items(terms)), default=0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        token_lists = split_words(pc.utf8_lower(texts))
        tokens = pc.ascii_rtrim(token_lists.flatten(), CLOSING_PUNCTUATION)
        trimmed_lengths = pc.utf8_length(
            pc.ascii_rtrim(tokens, CLOSING_PUNCTUATION + "!")
        ).to_numpy()
        is_single_char = in_rows_of(
            token_lists, (trimmed_lengths <= 1) & (get_text_sizes(tokens) > 0)
        )
        has_previous = ~mark_run_starts(is_single_char.owners())
        continues_span = (
            is_single_char.values & np.roll(is_single_char.values, 1) & has_previous
        )
        continues_span &= np.roll(continues_span, 1) | np.roll(continues_span, -1)
        if self._longest and len(tokens):
            continues_span |= self._later_chunks(tokens, np.append(has_previous, False))
        starts = np.flatnonzero(~continues_span)
        spans = pc.binary_join(
            group_into_lists(tokens, np.diff(starts, append=len(tokens))), " "
        )
        return group_into_lists(
            spans, is_single_char.with_values(~continues_span).sums()
        )

    def _later_chunks(self, tokens: pa.Array, has_previous: np.ndarray) -> np.ndarray:
        """Flag all but the first token of each run whose skeleton matches a target term."""
        encoded = tokens.dictionary_encode()
        distinct_tokens = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        # Leading and trailing symbols may be homoglyphs or punctuation, so try both variants.
        full = _to_skeletons(distinct_tokens)
        trimmed = _to_skeletons(pc.ascii_trim(distinct_tokens, punctuation))
        has_two_variants = pc.not_equal(full, trimmed).to_numpy(zero_copy_only=False)
        variants = pa.concat_arrays([full, trimmed])

        def get_variants(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids = token_ids[positions]
            extra_rows = np.flatnonzero(has_two_variants[ids])
            return np.append(np.arange(len(ids)), extra_rows), np.append(
                ids, ids[extra_rows] + len(full)
            )

        is_prefix = _is_in(variants, self._beginnings)
        positions = np.flatnonzero(is_prefix.reshape(2, -1).any(axis=0)[token_ids])
        runs, variant_ids = get_variants(positions)
        positions, skeletons, can_extend = (
            positions[runs],
            variants.take(variant_ids),
            is_prefix[variant_ids],
        )
        continues_span = np.zeros(len(tokens), bool)
        for n_gaps in range(1, self._longest):
            active = np.flatnonzero(can_extend & has_previous[positions + 1])
            if not len(active):
                break
            runs, variant_ids = get_variants(positions[active] + 1)
            positions, prefixes = positions[active[runs]] + 1, skeletons.take(
                active[runs]
            )
            skeletons = _concat_skeletons(prefixes, variants.take(variant_ids))
            is_match = _is_in(skeletons, self._words)
            prefix_lengths = pc.utf8_length(prefixes).to_numpy()
            for stem_length in self._stem_lengths:
                short_rows = np.flatnonzero(prefix_lengths < stem_length)
                stems = pc.utf8_slice_codeunits(
                    skeletons.take(short_rows), 0, stem_length
                )
                is_match[short_rows] |= _is_in(stems, self._stems)
            continues_span[positions[is_match, None] - np.arange(n_gaps)] = True
            can_extend = _is_in(skeletons, self._beginnings)
        return continues_span


class TextRestorer:
    """Decodes texts to their most likely intended words, lowercased and single-spaced.

    `corrections` follows `DECODED_SPAN_SCHEMA` and overrides the spans that would be decoded
    incorrectly using only the counts in `head`.
    """

    def __init__(
        self, head: GramCounts, split: SpanSplitter, corrections: pa.Table
    ) -> None:
        self._head = head
        self._split = split
        self._corrections = corrections
        self._translator = CachedWordEncoder(split, self._restore_spans)

    def restore_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the deobfuscated texts for each batch."""
        for _, restored in self._translator.apply(batches):
            yield pc.ascii_rtrim_whitespace(restored.to_strings())

    def restore_corrected(
        self, batches: Iterable[pa.StructArray]
    ) -> Iterator[pa.Array]:
        """Yield the deobfuscated texts for each batch of (text, corrections) structs."""
        for batch in batches:
            texts, corrections = batch.flatten()
            self._corrections = pa.Table.from_struct_array(corrections.flatten())
            yield from self.restore_batches([texts])

    def __reduce__(self) -> tuple:
        return TextRestorer, (self._head, self._split, self._corrections)

    def _restore_spans(self, spans: pa.Array) -> RaggedArray:
        lattices = map(Lattices, slice_batches([spans]))
        decoded_chunks = [
            batch.decode(lambda grams, _: self._head[grams]) for batch in lattices
        ]
        corrected = self._corrections["words"].take(
            pc.index_in(spans, self._corrections["span"])
        )
        return RaggedArray.of_bytes(
            pc.coalesce(corrected, pa.chunked_array(decoded_chunks, pa.string()))
        )


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace `restored` with each full text deobfuscated; empty for null or empty text."""
    df, restored = map_restored(docs, model, iter, "string")
    return (
        repartition_if_small(df)
        .withColumn("restored", restored)
        .drop(CORRECTIONS_COLUMN)
    )


def map_restored(
    docs: DataFrame, model: CharacterModel, step: ArrayStep, return_type: str
) -> tuple[DataFrame, Column]:
    """Return the rows of `docs` and a column that applies `step` to their deobfuscated texts.

    The DataFrame may include `CORRECTIONS_COLUMN`; drop it after using the returned column.
    """
    shared_corrections = DECODED_SPAN_SCHEMA.empty_table()
    restore_fn = TextRestorer.restore_batches
    input_col = sanitized_text()
    split = SpanSplitter(model.sought)
    if model.has_tail:
        corrections = _corrections(docs, split, model)
        (size_bytes,) = corrections.agg(
            F.sum(F.octet_length(F.concat("span", "words")))
        ).first()
        if (size_bytes or 0) <= SHARED_CORRECTION_BYTES:
            shared_corrections = corrections.toArrow()
        else:
            docs = _join_corrections(docs, split, corrections)
            restore_fn = TextRestorer.restore_corrected
            input_col = F.struct(input_col, CORRECTIONS_COLUMN)
    pipeline = partial(
        _chain_steps,
        partial(restore_fn, TextRestorer(model.head, split, shared_corrections)),
        step,
    )
    return docs, map_column(docs.sparkSession, pipeline, input_col, return_type)


def _chain_steps(
    first: ArrayStep, then: ArrayStep, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return then(first(batches))


def _corrections(
    docs: DataFrame, split: SpanSplitter, model: CharacterModel
) -> DataFrame:
    """Return (span, words) for spans that the full model and its head decode differently."""
    spark = docs.sparkSession
    texts = repartition_if_small(docs.select(sanitized_text()))
    spans = map_batches(texts, partial(_extract_ambiguous_spans, split), "text string")
    # Spans are small but expensive to decode, so set the partition count to stop AQE coalescing.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    unresolved = map_batches(
        spans.repartition(num_partitions, "text").distinct(),
        partial(_decode_with_head, model.head, model.marks),
        "spans array<string>, by_head array<string>, needed array<long>",
    )
    unresolved = materialize(
        unresolved.withColumn("block", F.monotonically_increasing_id())
    )
    tail_counts = (
        unresolved.select("block", F.explode("needed").alias("gram"))
        .join(model.grams, "gram")
        .groupBy("block")
        .agg(F.collect_list(F.struct("gram", "n")).alias("counts"))
    )
    blocks = unresolved.join(tail_counts, "block").select("spans", "by_head", "counts")
    decode_fn = partial(_decode_with_tail, model.head)
    return materialize(map_batches(blocks, decode_fn, "span string, words string"))


def _decode_with_head(
    head: GramCounts, marks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode spans using only the head counts, yielding one row per block of spans.

    Each row holds the spans whose lattice paths may need tail n-grams, their head-only decodings,
    and the distinct n-grams to look up.
    """

    def lookup_and_record_misses(
        grams: np.ndarray, span_indices: np.ndarray
    ) -> np.ndarray:
        counts = head[grams]
        rows = np.nonzero(counts == 0)[0]
        missing_grams = grams[counts == 0]
        in_filter = (
            marks[missing_grams % FILTER_BITS // 64] >> missing_grams % 64 & 1 == 1
        )
        tail_lookups.append(
            np.array([span_indices[rows[in_filter]], missing_grams[in_filter]])
        )
        return counts

    for spans in slice_batches(batch["text"] for batch in batches):
        tail_lookups = [np.empty((2, 0), np.int64)]
        decoded = Lattices(spans).decode(lookup_and_record_misses)
        unresolved_indices, needed_grams = map(np.unique, np.hstack(tail_lookups))
        block = (
            spans.take(unresolved_indices),
            decoded.take(unresolved_indices),
            pa.array(needed_grams),
        )
        row = [group_into_lists(items, [len(items)]) for items in block]
        yield pa.record_batch(row, ["spans", "by_head", "needed"])


def _decode_with_tail(
    head: GramCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in zip(*batch.columns)):
        spans, head_decoded, counts = (items.values for items in block)
        tail = GramCounts(*(column.to_numpy() for column in counts.flatten()))
        words = Lattices(spans).decode(lambda grams, _: head[grams] + tail[grams])
        yield pa.record_batch([spans, words], DECODED_SPAN_SCHEMA).filter(
            pc.not_equal(words, head_decoded)
        )


def _join_corrections(
    docs: DataFrame, split: SpanSplitter, corrections: DataFrame
) -> DataFrame:
    """Join each text to its corrections. Frequent spans and texts are salted to avoid skew."""
    digest = _digest(sanitized_text()).alias("digest")
    texts = repartition_if_small(docs.select(sanitized_text(), digest))
    extract_fn = partial(_extract_ambiguous_spans_by_text, split)
    spans = map_batches(texts, extract_fn, "digest binary, span string")
    corrections_by_text = (
        lookup_join(spans, corrections, "span")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("span", "words")).alias(CORRECTIONS_COLUMN))
    )
    nested_docs = docs.select(F.struct("*").alias("row"), digest)
    return lookup_join(nested_docs, corrections_by_text, "digest", "left").select(
        "row.*", CORRECTIONS_COLUMN
    )


def _digest(text: Column) -> Column:
    """Return a join key of at most 32 bytes: the text itself if shorter, else its SHA-256."""
    is_short = F.octet_length(text) < 32
    return F.when(is_short, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))


def _build_gram_filter(grams: DataFrame) -> np.ndarray:
    bitmasks = (
        grams.select(F.pmod("gram", F.lit(FILTER_BITS)).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 64, np.int64)
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


@cache
def _build_skeleton_table() -> np.ndarray:
    """Map each code point to its canonical homoglyph, or to 0 if it is an ignored symbol."""
    table = np.arange(0x110000, dtype="<u4") * (character_kinds() != SIGN)
    for homoglyph, letters in HOMOGLYPHS.items():
        table[list(map(ord, homoglyph + letters))] = ord(letters[0])
    return table


def _to_skeletons(words: pa.Array) -> pa.Array:
    """Normalize words by unifying homoglyphs, dropping ignored symbols and collapsing repeats."""
    code_points = RaggedArray.of_code_points(words)
    canonical = _build_skeleton_table()[code_points.values]
    letters = code_points.with_values(canonical).where(canonical > 0)
    collapsed = letters.where(
        mark_run_starts(letters.values) | mark_run_starts(letters.owners())
    )
    return collapsed.code_points_to_strings()


def _concat_skeletons(left: pa.Array, right: pa.Array) -> pa.Array:
    is_repeat = pc.equal(
        pc.utf8_slice_codeunits(left, -1), pc.utf8_slice_codeunits(right, 0, 1)
    )
    suffixes = pc.if_else(is_repeat, pc.utf8_slice_codeunits(right, 1), right)
    return pc.binary_join_element_wise(left, suffixes, "")


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def _is_ambiguous(spans: pa.Array) -> np.ndarray:
    masks = [Lattices(batch).are_ambiguous() for batch in slice_batches([spans])]
    return np.concatenate([np.empty(0, bool), *masks])


def _extract_ambiguous_spans(
    split: SpanSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for spans, _ in iter_tokenized_blocks(batches, split):
        yield pa.record_batch({"text": spans.filter(_is_ambiguous(spans))})


def _extract_ambiguous_spans_by_text(
    split: SpanSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for spans, encoded_batches in iter_tokenized_blocks(batches, split):
        is_ambiguous = _is_ambiguous(spans)
        for texts, span_ids in encoded_batches:
            ambiguous_ids = span_ids.where(is_ambiguous[span_ids.values])
            digests = texts["digest"].take(ambiguous_ids.owners())
            yield pa.record_batch(
                {"digest": digests, "span": spans.take(ambiguous_ids.values)}
            )


def _count_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for spans, encoded_batches in iter_tokenized_blocks(batches, SpanSplitter()):
        counts = sum(
            np.bincount(span_ids.values, minlength=len(spans))
            for _, span_ids in encoded_batches
        )
        trimmed = pc.ascii_rtrim(spans, CLOSING_PUNCTUATION + "!")
        yield pa.record_batch({"span": trimmed, "n": counts})


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in slice_batches(batches, 1 << 17):
        grams, word_indices = extract_word_grams(words["text"])
        gram_counts = pa.table({"gram": grams, "n": words["n"].take(word_indices)})
        totals = gram_counts.group_by("gram", use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()
