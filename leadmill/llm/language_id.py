"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language is modelled as a
Zstandard raw-content dictionary of sample passages. Texts are compressed in short windows, so that
the dictionary has as much effect at the end of a text as at the start.

The full text is normalised first: it is lower-cased, ASCII digits and punctuation are removed, and
words are deduplicated within each chunk of 1,000, since repeats compress well in any language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.selection import in_hash_sample, join_texts
from leadmill.llm.tasks import (
    repartition_and_filter,
    map_column,
    slice_batches,
    repartition_if_small,
    sanitized_text,
)
from leadmill.llm.words import iter_items
from leadmill.sources.files import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 900
PASSAGES_PER_LANGUAGE = 900
PASSAGE_BYTES = 256
WINDOW_BYTES = 2048
MIN_MARGIN = 0.02

# Dictionaries are shipped to every task, so their total size is capped. Over 290 full ones fit.
DICTIONARY_BYTES = 64 << 20

# ASCII digits and punctuation carry no language signal, nor do words repeated within a chunk of
# `WORDS_PER_CHUNK` words.
IGNORED_BYTES = (string.digits + string.punctuation).encode()
WORDS_PER_CHUNK = 1000

# Zstandard stores a block uncompressed unless it shrinks noticeably. This padding ensures that it
# does, so that even a single matching word affects the compressed size.
WINDOW_PADDING = bytes(64)

type Dictionaries = dict[str, bytes]


def fit_languages(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
) -> Dictionaries:
    """Build a dictionary for each value of `lang` in `docs` (doc_id, text, lang).

    At most `docs_per_language` documents are sampled by hash, and at most `passages_per_language`
    distinct passages are sampled from anywhere in them. Rows with no id, language or letters are
    ignored. Raises ValueError if the passages of all languages would exceed `DICTIONARY_BYTES`.
    """
    labelled = docs.select("doc_id", "lang").dropna()
    with_counts = labelled.join(materialize(labelled.groupBy("lang").count()), "lang")
    candidates = with_counts.where(
        in_hash_sample("doc_id", docs_per_language, F.col("count"))
    )
    sampled_docs = _limit_per_language(
        candidates, F.xxhash64("doc_id"), docs_per_language
    )
    passages_col = map_column(
        docs.sparkSession, _extract_passage_batches, sanitized_text(), "array<binary>"
    )
    passages = (
        join_texts(materialize(sampled_docs), docs)
        .where(F.col("text").rlike(r"\p{L}"))
        .select("lang", F.explode_outer(passages_col).alias("passage"))
        .dropna()
        .distinct()
    )
    sampled_passages = _limit_per_language(
        passages, F.xxhash64("passage"), passages_per_language
    )
    max_passages = DICTIONARY_BYTES // PASSAGE_BYTES
    rows = (
        sampled_passages.select("lang", "passage")
        .orderBy("lang", "place")
        .take(max_passages + 1)
    )
    if len(rows) > max_passages:
        raise ValueError(
            "`lang` has too many values for this many passages_per_language"
        )
    dictionaries: Dictionaries = {}
    for language, passage in rows:
        dictionaries[language] = dictionaries.get(language, b"") + bytes(passage)
    return dictionaries


def identify_languages(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `lang_margin` and `lang_rejected` columns, computed from the full text.

    The prediction is the language that compresses the text best, with ties broken by name. The
    margin, from 0 to 1, is the fraction of bytes saved relative to the runner-up; a text is
    rejected if it is below `min_margin`. A text that is null or has no letters is `und` with
    margin 0, and is rejected. With one dictionary, all other texts get its language with margin 1;
    with none, they are `und` with margin 0 but not rejected. All rows and columns are preserved,
    except that existing columns with these three names are replaced. Empty input gives an empty
    result.
    """
    prediction = _predict_language(docs, dictionaries, min_margin)
    output_columns = ("lang_pred", "lang_margin", "lang_rejected")
    return repartition_if_small(docs).withColumns(
        {name: prediction[name] for name in output_columns}
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving the others unchanged."""
    return repartition_and_filter(
        docs, ~_predict_language(docs, dictionaries, min_margin)["lang_rejected"]
    )


def _predict_language(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float
) -> Column:
    batch_fn = partial(_identify_batches, dictionaries, min_margin)
    schema = "lang_pred string, lang_margin double, lang_rejected boolean"
    return map_column(docs.sparkSession, batch_fn, sanitized_text(), schema)


def _limit_per_language(df: DataFrame, order_by: Column, limit: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def _split_into_windows(texts: pa.Array, size: int) -> Iterator[list[bytes]]:
    for text in iter_items(pc.utf8_lower(texts).cast(pa.binary())):
        word_chunks = batched(
            text.translate(None, IGNORED_BYTES).split(), WORDS_PER_CHUNK
        )
        normalised = b" %b " % b" ".join(
            chain.from_iterable(map(dict.fromkeys, word_chunks))
        )
        yield [
            normalised[start : start + size]
            for start in range(0, len(normalised), size)
        ]


def _extract_passage_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slice_batches(batches):
        yield pa.array(
            list(_split_into_windows(texts, PASSAGE_BYTES)), pa.list_(pa.binary())
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # These parameters disable entropy coding of literals, so all savings come from matches.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=(len(content) + 2 * WINDOW_BYTES).bit_length(),
        hash_log=17,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _identify_batches(
    dictionaries: Dictionaries, min_margin: float, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    languages = sorted(dictionaries)
    compressors = [
        _build_compressor(dictionaries[language]).compress for language in languages
    ]
    labels = pa.array([*languages, UNDETERMINED])
    for texts in slice_batches(batches):
        # Two sentinel columns of infinity ensure that a best and a second-best size always exist.
        compressed_sizes = np.full((len(texts), len(languages) + 2), np.inf)
        padded_windows = [
            [window + WINDOW_PADDING for window in windows]
            for windows in _split_into_windows(texts, WINDOW_BYTES)
        ]
        for lang_index, compress in enumerate(compressors):
            compressed_sizes[:, lang_index] = [
                sum(map(len, map(compress, windows))) for windows in padded_windows
            ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(languages)
        best_size, second_best_size = np.sort(compressed_sizes)[:, :2].T
        margin = 1 - np.divide(
            best_size, second_best_size, out=np.ones(len(texts)), where=is_classifiable
        )
        predictions = {
            "lang_pred": labels.take(
                np.where(
                    is_classifiable, compressed_sizes.argmin(axis=1), len(languages)
                )
            ),
            "lang_margin": margin,
            "lang_rejected": ~has_letter | (is_classifiable & (margin < min_margin)),
        }
        yield pa.record_batch(predictions).to_struct_array()
