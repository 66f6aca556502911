"""Tests for business rule overrides and rule change impact analysis."""

import json
from math import exp

import pytest

from leadmill.plans.calls.log import classify_calls
from leadmill.plans.rule_impact import rule_change_impact
from leadmill.rules import DEFAULT_RULES
from leadmill.sources.dumps import read_dump
from tests.support.compare import assert_same_rows, rows_of
from tests.support.dumps import make_call


def test_rules_without_overrides_keep_defaults():
    rules = DEFAULT_RULES.changed(
        {
            "message_groups": {"add": ["12"], "remove": ["55"]},
            "medium_keywords": {"Post": ["letter"], "Facebook": {"add": ["fb"]}},
        }
    )
    assert rules.message_groups == ("47", "12")
    assert list(rules.medium_keywords.items()) == [
        ("Facebook", ("facebook", "fb")),
        ("Inbound Call", ("call",)),
        ("Post", ("letter",)),
    ]
    assert rules.postal_statuses == DEFAULT_RULES.postal_statuses
    assert DEFAULT_RULES.changed({}) == DEFAULT_RULES


@pytest.mark.parametrize(
    "change",
    [
        {"message_group": ["12"]},
        {"message_groups": "12"},
        {"message_groups": [12]},
        {"message_groups": {"append": ["12"]}},
        {"decay_rate": 0},
    ],
)
def test_rejects_invalid_rule_override(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        DEFAULT_RULES.changed(change)


def test_keyword_overrides_reclassify_closer_outcomes(spark, dumps):
    outcomes = ("WON-Signed", "LOST-Price", "48REMIND-x", "24FOLLOW-x", "CHAT-x")
    input_dir = dumps(
        activity=[make_call(n, 1, outcome) for n, outcome in enumerate(outcomes)]
    )
    rules = DEFAULT_RULES.changed(
        {
            "sale_keywords": {"add": ["won"]},
            "lost_sale_keywords": {"add": ["lost"]},
            "follow_up_keywords": ["48remind"],
            "reached_keywords": {"add": ["chat"]},
        }
    )
    calls_df = classify_calls(read_dump(spark, input_dir, "activity"), rules)
    assert rows_of(calls_df, "dispid", "role", "sentiment", "contact_type") == [
        (0, "Closer", "Positive", "Contacted"),
        (1, "Closer", "Negative", "Contacted"),
        (2, "Closer", "Neutral", "Not Contacted"),
        (3, "Other", "Neutral", "Admin"),
        (4, "Other", "Neutral", "Contacted"),
    ]


def test_rule_change_impact_reports_before_and_after_metrics(spark, dumps, tmp_path):
    lead = {
        "status": "3",
        "lead_group": "47",
        "lastdispo": "LMS-x",
        "sub_source": "Spot 9",
    }
    mailing = {
        "channel": "mail",
        "campaign_name": "A",
        "filename": "a",
        "send_date": "20190103",
    }
    input_dir = dumps(
        deals=[{"dealid": 1, "email_address": "a@mail.example", **lead}],
        activity=[make_call(1, 1, "NIT-No")],
        campaigns=[
            {"entry_id": 1, **mailing},
            {"entry_id": 2, **mailing, "send_date": "20190104"},
        ],
        list_recipients=[{"filename": "a", "dealid": 1}],
        property_cases=[{"propertyid": 1, "status": "0", "startdate": "20180101"}],
    )
    overrides = {
        "sub_source_keywords": {"TV": {"add": ["spot"]}},
        "missed_keywords": {"remove": ["nit"]},
        "message_statuses": ["3"],
        "dead_case_statuses": [],
        "decay_rate": 1,
        "converting_outcome": "nit-no",
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))
    impact_df = rule_change_impact(spark, input_dir, str(tmp_path / "rules.json"))
    expected = [
        ("attribute_decay", "1", exp(-0.7) + exp(-1.4), exp(-1) + exp(-2)),
        ("campaign_conversions", "A", 0.0, 2.0),
        ("classified_activity", "Admin", 0.0, 1.0),
        ("classified_activity", "Not Contacted", 1.0, 0.0),
        ("crm_mail_list", "all", 0.0, 0.0),
        ("email_audience", "all", 0.0, 1.0),
        ("lead_mart", "Organic / Untracked", 1.0, 0.0),
        ("lead_mart", "TV", 0.0, 1.0),
        ("sms_audience", "all", 0.0, 0.0),
        ("stage_days_report", "Mortgage", 0.0, 1.0),
    ]
    assert_same_rows(rows_of(impact_df), expected)
