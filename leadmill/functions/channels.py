"""Column expressions for normalizing tracking tags and deriving a lead's medium and source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.text import as_column, first_match, is_present
from leadmill.rules import DEFAULT_RULES, Rules


def tracking_tag(text: Column | str) -> Column:
    """Lowercase a tracking tag, returning '' if it is missing or just a numeric ad network id."""
    return F.when(as_column(text).rlike("[^0-9]"), F.lower(text)).otherwise("")


def medium(lead_source: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map the raw lead source to a marketing medium, defaulting to the untracked medium."""
    matched_medium = first_match(F.lower(lead_source), rules.medium_keywords)
    return F.coalesce(matched_medium, F.lit(terms.UNTRACKED_MEDIUM))


def resolve_acquisition_source(
    heard_on: Column | str,
    utm_campaign: Column | str,
    utm_source: Column | str,
    sub_source: Column | str,
    fallback: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Resolve the acquisition source from the cleaned fields, passed in order of precedence.

    A non-empty `heard_on` (self-reported by the lead) or `utm_source` that matches no rule resolves
    to `terms.OTHER_SOURCE` instead of falling through to the next field.
    """
    return F.coalesce(
        first_match(heard_on, rules.heard_on_keywords),
        F.when(is_present(heard_on), terms.OTHER_SOURCE),
        first_match(utm_campaign, rules.utm_campaign_keywords),
        first_match(utm_source, rules.utm_source_keywords),
        F.when(is_present(utm_source), terms.OTHER_SOURCE),
        first_match(sub_source, rules.sub_source_keywords),
        fallback,
    )
