"""Parsers for string dates, numbers and flags. Invalid values return null instead of raising."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.text import as_column, contains_any, empty_to_null


def compact_date(text: Column | str) -> Column:
    """Parse the first eight characters as yyyyMMdd, so values like '20180105.0' are accepted.

    Casting byte slices is three times as fast as `to_date` and is independent of session config.
    The cast also accepts year 0 and single-digit days, so both are rejected explicitly.
    """
    raw_bytes = as_column(text).cast("binary")

    def slice_bytes(start: int, length: int) -> Column:
        return raw_bytes.substr(start, length).cast("string")

    iso_date = F.concat_ws("-", slice_bytes(1, 4), slice_bytes(5, 2), slice_bytes(7, 2))
    return F.when(
        (slice_bytes(1, 4) != "0000") & slice_bytes(8, 1).between("0", "9"),
        iso_date.try_cast("date"),
    )


def parse_compact_dates(*col_names: str) -> list[Column]:
    """Apply `compact_date` to each column, preserving the column names."""
    return [compact_date(name).alias(name) for name in col_names]


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the days from `start` to `end` as a bigint, negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def is_strictly_between(
    date_col: Column | str, after: date | None, before: date | None
) -> Column:
    """Return true for dates within the exclusive bounds. None leaves that side unbounded."""
    date_col = as_column(date_col)
    is_after_start = date_col > F.lit(after) if after else date_col.isNotNull()
    return is_after_start & (date_col < F.lit(before)) if before else is_after_start


def whole_number(text: Column | str) -> Column:
    """Truncate a plain decimal string to a bigint: '12.7' returns 12, but '1,204' returns null."""
    digits = F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.[0-9]+)?\z", 1)
    return empty_to_null(digits).try_cast("bigint")


def lowest_amount(text: Column | str) -> Column:
    """The whole units of a typed amount or of a range's lower end: '$1,200.50-$1,500' is 1200."""
    lower_bound = F.regexp_replace(F.substring_index(text, "-", 1), "[^0-9.]+", "")
    return empty_to_null(F.substring_index(lower_bound, ".", 1)).try_cast("bigint")


def extract_first_amount(text: Column | str) -> Column:
    """Extract the integer part of the first amount: 'approx. 1,000 to 1,500' returns 1000."""
    digits = F.regexp_extract(text, "[0-9]+(?:,[0-9]{3})*", 0)
    return empty_to_null(F.replace(digits, F.lit(","))).try_cast("bigint")


def is_flag_set(flag: Column | str) -> Column:
    """Return true if a string flag contains '1', as in '1' or '1.0'. Never returns null."""
    return contains_any(flag, ["1"])
