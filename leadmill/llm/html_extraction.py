"""Main-text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, depending on their kind and location. A linear
scan finds the contiguous run of blocks with the highest total, which is taken as the article.
Boilerplate marked up as a menu, advert, form or reader comment counts as one tag with no words, so
it is excluded even from the middle of the run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.llm.markup import BLOCK_TAGS, Element, Page
from leadmill.llm.tasks import (
    map_batches,
    map_column,
    slice_batches,
    repartition_if_small,
)
from leadmill.llm.words import iter_items

LABEL_SAMPLE_PAGES = 5000
BLOCK_SEPARATOR = "\n\n"

# A token is inside or outside the page's declared main content or, if the page declares none,
# inside or outside the container with the most words.
TOKEN_LOCATIONS = ("in_declared", "beside_declared", "in_wordiest", "beside_wordiest")

# Prior probability that a token is content, for each token kind and each of `TOKEN_LOCATIONS`.
WORD_PRIORS = {
    "word": (0.95, 0.10, 0.80, 0.12),
    "title_word": (0.95, 0.60, 0.95, 0.90),
    "link_word": (0.80, 0.01, 0.10, 0.01),
}
TAG_PRIORS = {
    "inline": (0.99, 0.60, 0.95, 0.70),
    "link": (0.90, 0.20, 0.60, 0.20),
    "paragraph": (0.98, 0.40, 0.90, 0.70),
    "list": (0.98, 0.20, 0.80, 0.30),
    "cell": (0.98, 0.02, 0.80, 0.03),
    "container": (0.95, 0.02, 0.30, 0.03),
    "furniture": (0.95, 0.01, 0.50, 0.02),
}
FEATURE_PRIORS = {
    (kind, location): prior
    for kind, priors in (WORD_PRIORS | TAG_PRIORS).items()
    for location, prior in zip(TOKEN_LOCATIONS, priors)
}
TAG_KINDS = {
    **dict.fromkeys(BLOCK_TAGS, "container"),
    **dict.fromkeys(
        "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split(), "paragraph"
    ),
    **dict.fromkeys("ul ol li dl dt dd".split(), "list"),
    **dict.fromkeys("caption thead tbody tfoot tr th td".split(), "cell"),
    "a": "link",
}

# A prior's pseudo-count is this many tokens plus this fraction of the observed count, because a
# site's pages share one template and their tokens are far from independent.
PRIOR_TOKEN_COUNT = 50
PRIOR_FRACTION = 0.5

type Feature = tuple[str, str]
type Weights = Mapping[Feature, float]


@dataclass(frozen=True, slots=True)
class PageSegment:
    """A text block with feature counts for its words and inner tags, or a tag between blocks."""

    text: str
    features: Mapping[Feature, int]


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a `text` column with the main text of `html`, using weights from `fit_token_weights`.

    The entire page is processed. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined by a blank line. One `<br>` is a space, and two
    end a block. The text is empty if the html is null, empty or has no content. Ties between
    regions go to the first. All rows, including duplicates, and all columns are preserved; an
    existing `text` column is replaced. Empty input gives an empty result.
    """
    batch_fn = partial(_extract_batches, dict(weights))
    return repartition_if_small(pages).withColumn(
        "text", map_column(pages.sparkSession, batch_fn, _sanitized_html(), "string")
    )


def fit_token_weights(labelled: DataFrame) -> Weights:
    """Fit token weights from labelled pages (html, text), ignoring rows with a null text.

    With p the smoothed probability that a token is content, a word's weight is -log(1 - p) and a
    tag's is log(p). Features are counted in Spark over all labelled pages. If there are none, only
    the priors are used.
    """
    examples = labelled.select(_sanitized_html(), F.make_valid_utf8("text"))
    schema = "kind string, place string, content long, seen long"
    counts = map_batches(examples.toDF("text", "article"), _count_features, schema)
    probs = dict(FEATURE_PRIORS)
    for kind, location, n_content, n_total in (
        counts.groupBy("kind", "place").sum().collect()
    ):
        pseudo_count = PRIOR_TOKEN_COUNT + PRIOR_FRACTION * n_total
        probs[kind, location] = (n_content + pseudo_count * probs[kind, location]) / (
            n_total + pseudo_count
        )
    return {
        (kind, location): -log(1 - prob) if kind in WORD_PRIORS else log(prob)
        for (kind, location), prob in probs.items()
    }


def label_by_markup(
    pages: DataFrame, sample_pages: int = LABEL_SAMPLE_PAGES
) -> DataFrame:
    """Return weak labels (html, text) for a sample of about `sample_pages` distinct pages.

    The text is what the markup declares as the article or main content, or null if there is none.
    """
    hash_bucket = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1)))
    sample = repartition_if_small(
        pages.where(hash_bucket < sample_pages).select("html").distinct()
    )
    return sample.withColumn(
        "text",
        map_column(
            pages.sparkSession, _extract_declared_batches, _sanitized_html(), "string"
        ),
    )


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of the highest-scoring region of a page."""
    page = Page(html)
    segments = _pieces(page, page.declared_content())
    scores = (
        sum(weights[feature] * n for feature, n in segment.features.items())
        for segment in segments
    )
    return BLOCK_SEPARATOR.join(
        segment.text for segment in segments[find_best_region(scores)] if segment.text
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum contiguous slice, or an empty one if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_region


def _sanitized_html() -> Column:
    return F.coalesce(F.make_valid_utf8("html"), F.lit(""))


def _pieces(page: Page, declared: frozenset[Element]) -> list[PageSegment]:
    content_elements = page.subtree(declared or {page.wordiest_container()})
    inside_location, outside_location = (
        TOKEN_LOCATIONS[:2] if declared else TOKEN_LOCATIONS[2:]
    )
    segments = []
    text_parts = []
    features = Counter()
    after_break = False

    def flush_block() -> None:
        if features:
            segments.append(
                PageSegment(" ".join("".join(text_parts).split()), dict(features))
            )
        text_parts.clear()
        features.clear()

    for text, element in page.tokens:
        location = inside_location if element in content_elements else outside_location
        if element.is_furniture and (text or element.parent.is_furniture):
            continue
        if text:
            text_parts.append(text)
            if n_words := _count_words(text):
                kind = "title_word" if element.name == "h1" else "word"
                features["link_word" if element.in_link else kind, location] += n_words
                after_break = False
            continue
        kind = (
            "furniture"
            if element.is_furniture
            else TAG_KINDS.get(element.name, "inline")
        )
        if element.name in BLOCK_TAGS or element.name == "br" and after_break:
            flush_block()
            segments.append(PageSegment("", {(kind, location): 1}))
        else:
            features[kind, location] += 1
        if element.name == "br":
            text_parts.append(" ")
            after_break = True
    flush_block()
    return segments


def _count_words(text: str) -> int:
    """Count words, estimating one per ten characters for scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _extract_batches(
    weights: Weights, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for pages in slice_batches(batches):
        yield pa.array(
            [extract_page_text(html, weights) for html in iter_items(pages)],
            pa.string(),
        )


def _extract_declared_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def extract_declared_text(page: Page) -> str | None:
        if not (content := page.declared_content()):
            return None
        return BLOCK_SEPARATOR.join(
            segment.text
            for segment in _pieces(page, content)
            if segment.text
            and any(location == TOKEN_LOCATIONS[0] for _, location in segment.features)
        )

    for pages in slice_batches(batches):
        yield pa.array(
            [extract_declared_text(Page(html)) for html in iter_items(pages)],
            pa.string(),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count how often each feature occurs in main content and in total.

    Each page is counted both with and without its declared content, so that weights are also
    learned for pages that declare none.
    """
    content_counts = Counter()
    total_counts = Counter()
    for rows in slice_batches(batch.drop_null() for batch in batches):
        for html, article in zip(iter_items(rows["text"]), iter_items(rows["article"])):
            page = Page(html)
            article_blocks = {
                " ".join(block.split()) for block in article.split(BLOCK_SEPARATOR)
            }
            for declared in {page.declared_content(), frozenset()}:
                segments = _pieces(page, declared)
                match_scores = (
                    len(seg.text) * (1 if seg.text in article_blocks else -1)
                    for seg in segments
                )
                for segment in segments:
                    total_counts.update(segment.features)
                for segment in segments[find_best_region(match_scores)]:
                    content_counts.update(segment.features)
    if total_counts:
        rows = [
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["kind", "place", "content", "seen"]
        )
