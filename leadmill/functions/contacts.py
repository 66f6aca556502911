"""Validation and normalization of emails, phone numbers, ZIP codes, and lead and agent names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.text import (
    as_column,
    is_present,
    is_full_match,
    strip,
    title_case,
)


def valid_email(text: Column | str) -> Column:
    """Return the lowercased email, or null if it is malformed or has surrounding whitespace."""
    return F.when(is_full_match(text, terms.EMAIL_PATTERN), F.lower(text))


def valid_phone(text: Column | str) -> Column:
    """Return a phone number's digits, keeping leading zeros and country code; null if malformed."""
    return F.when(
        is_full_match(text, terms.PHONE_PATTERN), F.regexp_replace(text, "[^0-9]+", "")
    )


def zip5(text: Column | str) -> Column:
    """Return the five-digit prefix of a ZIP code, or null if there is none."""
    text = as_column(text)
    return F.when(text.rlike("^[0-9]{5}"), text.substr(1, 5))


def greeting_name(text: Column | str) -> Column:
    """Normalize a name to 'First Last', removing parenthesized text, symbols and middle names.

    Four-word names usually refer to a couple ('Bob & Sue Ray'), so they get a generic greeting.
    """
    without_parens = F.regexp_replace(strip(text), r"\([^\n]*\)", "")
    without_symbols = F.regexp_replace(without_parens, "[^A-Za-z0-9 -]+", "")
    addressee = F.regexp_replace(
        without_symbols, r"\A(?:[^ ]* ){3}[^ ]*\z", terms.COUPLE_GREETING
    )
    first_and_last = F.regexp_replace(addressee, " .* ", " ")
    return F.when(is_present(text), title_case(first_and_last)).otherwise(
        terms.FALLBACK_GREETING
    )


def with_greeting_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add full_name (see `greeting_name`), first_name and last_name (null for one-word names)."""
    full_name = F.col("full_name")
    return df.withColumn("full_name", greeting_name(name_col)).withColumns(
        {
            "first_name": F.substring_index(full_name, " ", 1),
            "last_name": F.when(
                full_name.contains(" "), F.substring_index(full_name, " ", -1)
            ),
        }
    )


def signature_name(login: Column | str) -> Column:
    """Format a login (first name plus last initial) as a signature: 'johnd' becomes 'John D.'."""
    login = as_column(login)
    signature = F.concat(
        F.upper(login.substr(1, 1)),
        F.lower(login.substr(F.lit(2), F.length(login) - 2)),
        F.lit(" "),
        F.upper(login.substr(-1, 1)),
        F.lit("."),
    )
    is_person = (login != terms.SYSTEM_LOGIN) & (F.length(login) >= 2)
    return F.when(is_person, signature).otherwise(terms.DEFAULT_SIGNATURE)
