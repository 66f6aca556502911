"""Tests for reports on small inputs with hand-computed results. Personal data is synthetic."""

from datetime import date, datetime

from leadmill.plans.audiences.postal import household_mail_list
from leadmill.plans.calls.performance import appointment_handoffs, attempts_to_reach
from leadmill.plans.cases.durations import case_closing_curve
from leadmill.plans.leads.conversion import sales_by_fee_band, tv_advert_response
from leadmill.plans.leads.feeds import form_fee_export
from tests.support.compare import assert_same_rows, rows_of
from tests.support.dumps import make_call

SALE = "SALE-Sales Completed"
BOOKING = "APSET-Meeting booked"


def test_fee_range_is_banded_by_lower_bound(spark, dumps):
    fees = [
        (1, "900 to 1400"),
        (2, "$3,100"),
        (2, "approx. 800"),
        (2, "?"),
        (3, "1,000-2,000"),
    ]
    sale_fields = {"salesdate": "20190101", "sold_tr_rev": 50}
    input_dir = dumps(
        deals=[
            {"dealid": 1, **sale_fields},
            {"dealid": 2, **sale_fields, "cancelsale": "1.0"},
            {"dealid": 3},
        ],
        inbound_records=[
            {"record_id": n, "feed": "form", "dealid": dealid, "mfee": fee}
            for n, (dealid, fee) in enumerate(fees)
        ],
    )
    assert rows_of(sales_by_fee_band(spark, input_dir)) == [
        (750, 2, 2, 1.0, 50),
        (1000, 1, 0, 0.0, 0),
    ]
    assert rows_of(form_fee_export(spark, input_dir), "record_id", "fee")[0] == (
        0,
        9001400,
    )


def test_lists_every_attempt_up_to_first_contact(spark, dumps):
    outcomes = {1: ["LMS-x"] * 14 + [BOOKING], 2: ["LMS-x", "DUPE-x", BOOKING, "LMS-x"]}
    calls = [
        make_call(100 * n + k, n, outcome)
        for n in outcomes
        for k, outcome in enumerate(outcomes[n])
    ]
    assert rows_of(attempts_to_reach(spark, dumps(activity=calls))) == [
        (1, 2, 0, 0.0),
        (2, 2, 1, 0.5),
        *((n, 1, 0, 0.0) for n in range(3, 15)),
        (15, 1, 1, 1.0),
    ]


def test_sale_is_attributed_to_latest_preceding_appointment(spark, dumps):
    history = [
        (1, BOOKING, "20190101", 10),
        (1, BOOKING, "20190103", 11),
        (1, SALE, "20190107", 20),
        (1, BOOKING, "20190109", 12),
        (2, BOOKING, "20190105", 11),
        (2, SALE, "20190106", 20),
        (3, SALE, "20190106", 21),
    ]
    calls = [make_call(n, *row[:3], userid=row[3]) for n, row in enumerate(history)]
    handoffs = appointment_handoffs(spark, dumps(activity=calls))
    assert rows_of(handoffs) == [(None, 21, 1, None), (11, 20, 2, 2.5)]


def test_closing_curve_treats_open_cases_as_right_censored(spark, dumps):
    # Two cases closed after 10 and 30 days, two open for 20 and 40, one closed before it started.
    cases = [
        ("0101", "0111"),
        ("0101", "0131"),
        ("0121", ""),
        ("0101", ""),
        ("0105", "0102"),
    ]
    input_dir = dumps(
        property_cases=[
            {
                "propertyid": n,
                "startdate": f"2018{start}",
                "statusarray": f"x|Closed,2018{end}",
            }
            for n, (start, end) in enumerate(cases)
        ]
    )
    curve = rows_of(case_closing_curve(spark, input_dir, as_of=date(2018, 2, 10)))
    assert_same_rows(
        curve, [("Mortgage", 10, 4, 1, 1 / 4), ("Mortgage", 30, 2, 1, 5 / 8)]
    )


def test_advert_callers_are_counted_in_week_of_first_call(spark, dumps):
    calls = [
        ("0205550101", 8),
        ("020-555-0101", 15),
        ("0205550102", 9),
        ("0205550103", 9),
        ("", 9),
    ]
    leads = [
        (1, "0205550101", "20180101", "20180202"),
        (2, "0205550102", "20190109", "20190120"),
    ]
    input_dir = dumps(
        deals=[
            dict(zip(("dealid", "home_phone", "datecr", "salesdate"), lead))
            for lead in leads
        ],
        inbound_records=[
            {
                "record_id": n,
                "feed": "tv_call",
                "phone": phone,
                "submitted_at": datetime(2019, 1, day),
            }
            for n, (phone, day) in enumerate(calls)
        ],
    )
    assert rows_of(tv_advert_response(spark, input_dir)) == [
        (date(2019, 1, 7), 4, 3, 2, 1, 1)
    ]


def test_mail_list_is_deduplicated_by_household(spark, dumps):
    contacts = [
        ("Marguerite Olsen", "12 Harbour Road", "01234"),
        ("Marguerite Olson", "12 HARBOUR ROAD", "01234"),
        ("Marguerite Olsen", "12 Harbour Road", "09999"),
        ("Tobias Quill", "98 Mill Lane", "01234"),
    ]
    common_fields = {"status": "1", "city": "Ash", "state": "MA"}
    deals = [
        {
            "dealid": n,
            "client_name": name,
            "street_address": street,
            "zip_code": zip_code,
            **common_fields,
        }
        for n, (name, street, zip_code) in enumerate(contacts)
    ]
    assert rows_of(household_mail_list(spark, dumps(deals=deals)), "dealid") == [
        (0,),
        (2,),
        (3,),
    ]
