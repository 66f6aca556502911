"""Call outcome classifiers, which expect the lowercased text returned by `normalize_outcome`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill import terms
from leadmill.functions.text import as_column, contains_any, empty_to_null, first_match
from leadmill.rules import DEFAULT_RULES, Rules


def normalize_outcome(dispo: Column | str) -> Column:
    """Lowercase the call disposition without trimming it. Null or empty input returns null."""
    return F.lower(empty_to_null(dispo))


def outcome_code(dispo: Column | str) -> Column:
    """Extract the code from a 'CODE-Description' string, preserving case; null if there is none."""
    return empty_to_null(F.regexp_extract(dispo, f"^{terms.OUTCOME_CODE_PATTERN}", 0))


def agent_role(outcome: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Infer the agent's role from the outcome: 'Fronter' (first-line), 'Closer' or 'Other'."""
    fronter_keywords = (
        *rules.refusal_keywords,
        *rules.appointment_keywords,
        *rules.missed_keywords,
    )
    closer_keywords = (
        *rules.sale_keywords,
        *rules.lost_sale_keywords,
        *rules.follow_up_keywords,
    )
    return _classify_outcome(
        outcome,
        {terms.FRONTER: fronter_keywords, terms.CLOSER: closer_keywords},
        terms.OTHER_ROLE,
    )


def sentiment(outcome: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify the outcome's sales sentiment as 'Negative', 'Positive' or 'Neutral'."""
    keywords_by_label = {
        terms.NEGATIVE: (*rules.refusal_keywords, *rules.lost_sale_keywords),
        terms.POSITIVE: (*rules.appointment_keywords, *rules.sale_keywords),
    }
    return _classify_outcome(outcome, keywords_by_label, terms.NEUTRAL)


def contact_type(outcome: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Whether the person was reached: 'Not Contacted', 'Contacted' or 'Admin'."""
    answered_keywords = (*rules.appointment_keywords, *rules.refusal_keywords)
    decision_keywords = (*rules.sale_keywords, *rules.lost_sale_keywords)
    keywords_by_label = {
        terms.NOT_CONTACTED: (*rules.missed_keywords, *rules.follow_up_keywords),
        terms.CONTACTED: (
            *answered_keywords,
            *decision_keywords,
            *rules.reached_keywords,
        ),
    }
    return _classify_outcome(outcome, keywords_by_label, terms.ADMIN)


def is_lead_facing(outcome: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return true if the outcome is non-null and is not back-office work. Never returns null."""
    return as_column(outcome).isNotNull() & ~contains_any(
        outcome, rules.office_work_keywords
    )


def _classify_outcome(
    outcome: Column | str, keywords_by_label: Mapping[str, Iterable[str]], fallback: str
) -> Column:
    return F.coalesce(
        first_match(outcome, keywords_by_label),
        F.when(as_column(outcome).isNotNull(), fallback),
    )
