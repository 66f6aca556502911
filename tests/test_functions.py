"""Test the cleaning and classification functions on example inputs. All values are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.functions import channels, contacts, outcomes, parsing, text
from leadmill.plans.leads.cleansing import with_source

EXAMPLES = {
    contacts.greeting_name: {
        " ann LEE ": "Ann Lee",
        "mary-jane q. o'neil": "Mary-Jane Oneil",
        "ann lee (rep)": "Ann ",
        "Bob & Sue Ray": "There !",
        "a b c d e": "A E",
        "José": "Jos",
        " ": "",
        "": "there",
        None: "there",
    },
    contacts.valid_phone: {
        "(202) 555-0143": "2025550143",
        "+1 020.555.0143": "10205550143",
        "+12025550143": None,
        "1-202-555-0143": None,
        "2025550143\n": None,
    },
    contacts.valid_email: {
        "Ann.Lee+x@Mail.EXAMPLE": "ann.lee+x@mail.example",
        " ann@mail.example": None,
        "ann@mail.example\n": None,
        "ann@example": None,
    },
    contacts.zip5: {"01234-5678": "01234", "1234": None, " 01234": None},
    contacts.signature_name: {
        "johnd": "John D.",
        "JOHND": "John D.",
        "jd": "J D.",
        "j": "Taylor M.",
        "SYSTEM": "Taylor M.",
        None: "Taylor M.",
    },
    outcomes.outcome_code: {
        "DNC-x": "DNC",
        "TEMP DNC": "TEMP ",
        "30 DAYS CBK": "3",
        "-x": None,
    },
    outcomes.agent_role: {
        "ccbk": "Fronter",
        "nosale": "Closer",
        "fileupdate": "Other",
        None: None,
    },
    outcomes.sentiment: {
        "nosale": "Negative",
        "holdsale": "Positive",
        "lms": "Neutral",
        None: None,
    },
    outcomes.contact_type: {
        "24follow": "Not Contacted",
        "apset": "Contacted",
        "dupe": "Admin",
    },
    outcomes.is_lead_facing: {
        "lms": True,
        "undoholdsale": False,
        "temp dnc": False,
        None: False,
    },
    channels.tracking_tag: {"12345": "", None: "", "Spring_ChatBot": "spring_chatbot"},
    parsing.compact_date: {
        "20180105.0": date(2018, 1, 5),
        "20160229": date(2016, 2, 29),
        "20180231": None,
        "00000000": None,
        " 20180105": None,
        "2018015": None,
    },
    parsing.whole_number: {
        "12.7": 12,
        "-3.9": -3,
        "1,204": None,
        "": None,
        "9" * 19: None,
    },
    parsing.lowest_amount: {
        "$1,200.50-$1,500": 1200,
        "approx. 900": None,
        "-900": None,
        "900 to 1400": 9001400,
    },
    text.title_case: {
        "O'NEIL 3RD": "O'Neil 3Rd",
        " rue  d'ÉTÉ\nb": " Rue  D'Été\nB",
        None: None,
    },
    text.strip: {"  a  b\t\n": "a  b", "  ": ""},
}


def apply(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    assert apply(spark, function, EXAMPLES[function]) == EXAMPLES[function]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aZéÑ3 '-\n.", max_size=12), min_size=100, max_size=100))
def test_title_case_matches_python(spark, values):
    assert apply(spark, text.title_case, values) == {
        value: value.title() for value in values
    }


def test_compact_date_matches_python_with_up_to_two_typos(spark):
    values = {"20160229", "00010101", "15821010"}
    typos = ["", *"0139 -+T.\té"]
    for _ in range(2):
        values |= {
            v[:i] + typo + v[i + 1 :]
            for v in values
            for i in range(9)
            for typo in typos
        }

    def parse_expected_date(value):
        try:
            return (
                date.fromisoformat(value[:8]) if re.match("[0-9]{8}", value) else None
            )
        except ValueError:
            return None

    assert apply(spark, parsing.compact_date, values) == {
        v: parse_expected_date(v) for v in values
    }


def test_source_uses_highest_priority_field(spark):
    cases = [
        ("Radio ad", "chatbot", "google", None, "Web", "Radio"),
        ("online search", None, "google", None, "Web", "Other"),
        (None, "my_chatbot", "google", None, "Web", "Facebook Messenger"),
        (None, None, "facebookmsg", "tv", "Web", "Facebook"),
        (None, None, "123", "Online Search", "Web", "PPC"),
        (None, None, None, "misc", "Inbound Call", "Inbound Call"),
        (None, None, None, None, None, "Organic / Untracked"),
    ]
    columns = (
        "hearduson",
        "utm_campaign",
        "utm_source",
        "sub_source",
        "lead_source",
        "expected",
    )
    deals_df = spark.createDataFrame(cases, columns).selectExpr("*", "'' AS utm_medium")
    assert [row.source for row in with_source(deals_df).collect()] == [
        case[-1] for case in cases
    ]
