"""String helpers for keyword matching and for case and whitespace normalization."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def prevent_pushdown(col: Column) -> Column:
    """Block predicate pushdown through an expensive column used in a later filter or join.

    The optimizer would push the predicate below the projection and evaluate the expression twice.
    It cannot push the predicate below a generator. The column's value is unchanged.
    """
    return F.explode(F.array(col))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def is_present(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return true if any keyword is a case-sensitive substring. Null input returns false."""
    text = as_column(text)
    conditions = [text.contains(keyword) for keyword in keywords] or [F.lit(False)]
    return text.isNotNull() & reduce(or_, conditions)


def first_match(text: Column | str, rules: Mapping[str, Iterable[str]]) -> Column:
    """Return the first label in `rules` with a keyword found in the text, or null."""
    matches = (
        F.when(contains_any(text, keywords), label) for label, keywords in rules.items()
    )
    return F.coalesce(*matches)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, whereas `trim` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def title_case(text: Column | str) -> Column:
    """Title-case each sequence of letters: "O'NEIL" becomes "O'Neil".

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each
    sequence and removed afterwards.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
