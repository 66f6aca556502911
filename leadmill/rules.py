"""User-configurable business rules: keywords, statuses, queues and two attribution settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from types import MappingProxyType
from typing import Any

from pyspark.sql import SparkSession

from leadmill.sources.files import read_json

type Keywords = tuple[str, ...]
type KeywordTable = Mapping[str, Keywords]

AD_NETWORKS = ("google", "bing", "youtube", "msn", "adroll", "linkedin")


@dataclass(frozen=True)
class Rules:
    """Business rule configuration.

    Keywords match as case-sensitive substrings. In a keyword table, the first matching label wins.
    """

    # Matched against the lowercased outcome of a first-line call: refusal, appointment, no contact.
    refusal_keywords: Keywords = (
        "ows",
        "gotrid",
        "cant",
        "notenough",
        "awc",
        "clsrnoap",
        "moveto",
        "custnoap",
        "spanish",
        "mtg not qualified (no fraud)",
    )
    appointment_keywords: Keywords = ("apset", "apconfirmed", "aprschld")
    missed_keywords: Keywords = (
        "lms",
        "cbk",
        "email",
        "nas",
        "mbf",
        "nit",
        "dnc",
        "dna",
        "wrong",
        "asm",
        "notwknumb",
        "allbusy",
    )

    # Matched against the lowercased outcome of a closer call: sale, lost sale, unanswered reminder.
    sale_keywords: Keywords = ("sale", "sentvo-sent to vo")
    lost_sale_keywords: Keywords = ("nosale", "cancelsave")
    follow_up_keywords: Keywords = ("24follow",)

    # Additional outcomes, for any role, that indicate the person was reached.
    reached_keywords: Keywords = ("sentvo",)

    # Administrative outcomes; these calls are ignored when determining a lead's last agent.
    office_work_keywords: Keywords = (
        "filepayupdate",
        "fileupdate",
        "closer",
        "dupe",
        "oth",
        "callasap",
        "unreserve",
        "2ndfr",
        "rshsale",
        "spam",
        "undocancel",
        "qarecover",
        "vonurt",
        "taskdone",
        "error",
        "pendingcancel",
        "frchg",
        "holdsale",
        "vocbk",
        "voblowout",
        "votask",
        "attyupdate",
        "attyvo",
        "temp dnc",
    )

    # Medium, derived from the lowercased lead source.
    medium_keywords: KeywordTable = MappingProxyType(
        {"Facebook": ("facebook",), "Inbound Call": ("call",)}
    )

    # Acquisition source, derived from the lead's self-reported source and three tracking tags.
    heard_on_keywords: KeywordTable = MappingProxyType(
        {
            "Radio": ("RADIO", "Radio", "radio"),
            "PPC": ("ONLINE SEARCH", "Online Search"),
            "Facebook": ("FACEBOOK", "Facebook", "facebook"),
            "TV": ("TV", "Tv", "tv"),
        }
    )
    utm_campaign_keywords: KeywordTable = MappingProxyType(
        {"Facebook Messenger": ("chatbot",)}
    )
    utm_source_keywords: KeywordTable = MappingProxyType(
        {"Facebook": ("facebook",), "PPC": AD_NETWORKS, "BBB": ("bbb",)}
    )
    sub_source_keywords: KeywordTable = MappingProxyType(
        {
            "FB Call": ("facebook inbound call",),
            "Referral": ("refer",),
            "Facebook": ("facebook", "fb"),
            "PPC": ("online search", "keywordcampaign", *AD_NETWORKS),
            "TV": ("tv",),
            "BBB": ("bbb",),
            "Radio": ("radio",),
        }
    )

    # Messaging eligibility: keywords for the outcome code, lead status and work queue.
    terminal_outcome_codes: Keywords = ("DNC", "WRONG", "GOTRID", "AWC", "CANT", "NIT")
    message_statuses: Keywords = ("1", "2")
    message_groups: Keywords = ("47", "55")

    # Direct mail eligibility: keywords for the status, lowercased street, and city or state.
    postal_statuses: Keywords = ("1", "2", "5a")
    placeholder_streets: Keywords = ("will provide", "refused")
    excluded_regions: Keywords = ("Canada", "CANADA", "canada")

    # Lead and case status codes, matched exactly.
    won_lead_statuses: Keywords = ("6", "7")
    dead_case_statuses: Keywords = (
        "0",
        "1d",
        "1e",
        "1f",
        "1g",
        "1h",
        "1i",
        "1l",
        "1m",
        "1n",
    )

    # Message attribution: the conversion outcome (exact, lowercased) and the credit decay rate.
    converting_outcome: str = "sale-sales completed"
    decay_rate: float = 0.7

    def changed(self, overrides: Mapping[str, Any]) -> Rules:
        """Return a copy of these rules with `overrides`, in rule file format, applied.

        Keyword rules accept a replacement list or {"add": [...], "remove": [...]}. Keyword tables
        accept the same per label; new labels are matched last. Raises `ValueError` for an unknown
        rule name or an invalid value.
        """
        if unknown := sorted(set(overrides) - {field.name for field in fields(self)}):
            raise ValueError(f"There is no rule called {', '.join(unknown)}")
        updates = {
            name: _apply_override(name, getattr(self, name), value)
            for name, value in overrides.items()
        }
        return replace(self, **updates)


DEFAULT_RULES = Rules()


def read_rules(spark: SparkSession, rule_file: str) -> Rules:
    """Read overrides from a JSON file and apply them to the default rules."""
    return DEFAULT_RULES.changed(read_json(spark, rule_file))


def _apply_override(name: str, current: Any, override: Any) -> Any:
    match current, override:
        case tuple(), [*keywords] if all(isinstance(kw, str) and kw for kw in keywords):
            return tuple(keywords)
        case tuple(), {**edits} if set(edits) <= {"add", "remove"}:
            added, removed = (
                _apply_override(name, (), edits.get(op, [])) for op in ("add", "remove")
            )
            return tuple(kw for kw in (*current, *added) if kw not in removed)
        case {**table}, {**edits}:
            updates = {
                label: _apply_override(name, table.get(label, ()), edit)
                for label, edit in edits.items()
            }
            return MappingProxyType(table | updates)
        case str(), str():
            return override
        case float(), float() | int() if override > 0:
            return float(override)
    raise ValueError(f"The rule {name} can't be changed to {override!r}")
