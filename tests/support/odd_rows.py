"""Small dumps with nulls, duplicates, ties, malformed text and a hot key on a third of the rows.

All names, addresses and corrupted values are synthetic.
"""

import random
from datetime import datetime, timedelta

MISSING = [None, ""]
BAD_DATES = [
    *MISSING,
    "0",
    "00000000",
    "00000105",
    "20180231",
    "2019011",
    "2019-01-05",
    " 20190105",
    "2019010 ",
    "２０１９０１０５",
    "+2019010",
]
JANUARY = [
    f"201901{day:02d}" for day in (1, 2, 5, 7, 8, 8, 8, 9, 14, 15, 23, 24, 25, 26)
]
DATES = [
    *JANUARY * 2,
    "20190108.0",
    "20181104",
    "20181130",
    "20180301",
    "20160229",
    *BAD_DATES,
]
CASE_DATES = [
    *[
        "20180301",
        "20180331",
        "20180401",
        "20180501",
        "20180722",
        "20180822",
        "20180823",
    ]
    * 4,
    "20170101.0",
    "20181003",
    "20181105",
    *BAD_DATES,
]
FLAGS = [None, "0", "0", "0", "0", "0", "0.0", "0.0", "0.0", "1", "1.0"]
NAMES = [
    *MISSING,
    " ",
    "ann",
    " ann LEE ",
    "mary-jane q. o'neil",
    "Mary-Jane Q ONeal",
    "ann lee (rep)",
    "Bob & Sue Ray",
    "a b c d e",
    "José Ñandú",
    "(a\nb) c",
    "(a\rb) c",
    "\u00a0 zed  roe\u2003",
    'Al "Big, Al" 3rd\\',
    "🌴",
    "Marianne Okafor",
    "Mariane Okafo",
    "x" * 1500,
]
STREETS = [
    *MISSING,
    "Will Provide later",
    "REFUSED",
    "12 o'neil 3rd st",
    "12 O'NEIL 3RD ST",
    "21 ONeil 3rd St",
    "4 rue d'été\nApt 2",
    " 9 elm road ",
    "9 elm rd",
    "NA",
    "7 A\r\nB Street",
    *[f"{number} Long Meadow Lane" for number in range(95, 125)],
]
PLACES = [
    *MISSING,
    "Quebec, Canada",
    "CANADA",
    "CaNaDa",
    *["Springfield", "o'fallon", "IL"] * 6,
]
ZIPS = [
    *MISSING,
    "1234",
    "X0X 0X0",
    " 01234",
    *["01234", "01234-5678", "99999", "55555"] * 2,
]
OUTCOMES = [
    *MISSING,
    "LMS-Voicemail",
    "lms-voicemail",
    " LMS-Voicemail",
    "CBK-Later",
    "NOSALE-No",
    "24FOLLOW",
    "HOLDSALE-x",
    "FILEUPDATE-Edited",
    "TEMP DNC",
    "DNC-Stop",
    "30 DAYS CBK",
    "-x",
    "SENTVO-Other",
    "SENTVO-Sent to VO",
    "MTG Not Qualified (No Fraud)",
    "ÉCHEC-x",
    'say "no",\nthen',
    *["APSET-Booked", "SALE-Sales Completed", "sale-sales completed"] * 2,
]
TAGS = [
    *MISSING * 4,
    "123",
    "12\n",
    "Google",
    "my_ChatBot",
    "facebookmsg",
    "BBB",
    "ÉTÉ",
    "fb tv",
]
LABELS = [
    *MISSING,
    "2",
    "3",
    "1b",
    "10",
    "Welcome",
    "welcome",
    "Estoppel",
    "Hold",
    "Closed",
    "Today",
    "Transfer Days",
    "Inventory - New",
    "a note",
    " 2",
    "Doc Date",
]
COUNTS = [*MISSING, "12", "12.0", "12.7", "-3.9", "1,204", "n/a", " 4", "5\n", "9" * 20]


def make_edge_case_tables(seed):
    """Generate rows for every dump, satisfying only the constraints that real dumps guarantee."""
    rng = random.Random(seed)
    lead_ids = [-5, 0, *range(1, 180), *range(65_500, 65_570), 2**40]
    emails = [f"lead{number}@mail.example" for number in range(70)]
    phones = [f"(020) 555-{number:04d}" for number in range(120)]
    pools = {
        "lead": [None, 999, *lead_ids, *[7] * 120],
        "email": [
            *MISSING,
            " lead1@mail.example",
            "lead2@mail.example\n",
            "LEAD3@Mail.Example",
            "a@b",
            *emails,
            *["none@mail.example"] * 14,
        ],
        "phone": [
            *MISSING * 9,
            "020.555.0001",
            "+1 020 555 0002",
            "1-020-555-0003",
            "0205550004\n",
            "020\v555\t0005",
            *phones,
            *["000-000-0000"] * 14,
        ],
        "case": [None, 999, *range(40), *[3] * 20],
    }
    return {
        "deals": _make_deals(rng, lead_ids, pools),
        "activity": _make_activity(rng, pools),
        "agents": _rows(
            rng, "userid", range(6), fname=[*MISSING, " Al", "Bo"], lname=[None, "Yu"]
        ),
        "property_cases": _make_cases(rng, pools),
        "case_log": _make_case_log(rng, pools),
        "vendor_addresses": _make_vendor_addresses(rng, pools),
        "inbound_records": _make_inbound_records(rng, pools),
        "campaigns": _campaigns(rng),
        "email_sends": _sends(rng, pools),
        "list_recipients": _rows(
            rng,
            "filename",
            rng.choices(["a.csv", "A.csv", "b c.csv", "", "stray.csv"], k=400),
            dealid=pools["lead"],
        ),
        "zip_county": _rows(
            rng,
            "row_no",
            range(12),
            zip=[None, "01234", "1234", "99999"],
            county=[None, "Ash", "Elm"],
        ),
        "label_aliases": _make_aliases(),
    }


def _rows(rng, key, ids, **column_pools):
    return [
        {key: id_, **{name: rng.choice(pool) for name, pool in column_pools.items()}}
        for id_ in ids
    ]


def _add_duplicates(rng, rows):
    with_duplicates = [
        *rows,
        *rng.choices(rows, k=len(rows) // 10),
        *[rng.choice(rows)] * 30,
    ]
    rng.shuffle(with_duplicates)
    return with_duplicates


def _assign_loads(rng, key, rows):
    """Assign random load timestamps, keep one version per key and load, then add exact duplicates."""
    load_timestamps = [datetime(2019, 1, day, 2) for day in (3, 9, 10, 16, 27)]
    timestamped_rows = [
        {**row, "loaded_at": rng.choice(load_timestamps)} for row in rows
    ]
    versions = {(row[key], row["loaded_at"]): row for row in timestamped_rows}
    return _add_duplicates(rng, list(versions.values()))


def _make_boundary_timestamps():
    """Return timestamps at and around midnight, whole weeks apart, to exercise boundaries and ties."""
    days = [datetime(2019, 1, day) for day in (1, 2, 7, 8, 14, 15, 24)] + [
        datetime(2018, 11, 4)
    ]
    offsets = [*(timedelta(microseconds=n) for n in (0, 1, -1)), timedelta(hours=9)]
    return [None, *(day + offset for day in days for offset in offsets)]


def _make_deals(rng, lead_ids, pools):
    amounts = [None, 0, 1, 2500]
    return _rows(
        rng,
        "dealid",
        lead_ids,
        status=[*MISSING, "1", "1", "2", "10", "5a", "5A", "3", "6", "6", "7", "6 "],
        client_name=NAMES,
        email_address=pools["email"],
        home_phone=pools["phone"],
        secondary_phone=[*pools["phone"], *[None] * 300],
        street_address=STREETS,
        city=PLACES,
        state=PLACES,
        zip_code=ZIPS,
        lead_source=[
            *MISSING,
            "Site",
            "site",
            "Facebook Call",
            "INBOUND CALL",
            "Brand A",
        ],
        sub_source=[
            *TAGS,
            "Facebook Inbound Call",
            "Referred",
            "Online Search",
            "radio",
            "TV",
        ],
        hearduson=[
            *MISSING * 9,
            "Radio ad",
            "online search",
            "Online Search",
            "facebook tv",
            "Tv",
        ],
        utm_term=TAGS,
        utm_campaign=TAGS,
        utm_source=TAGS,
        utm_medium=TAGS,
        utm_content=[*TAGS, "N/A", "nan", "NULL", "null", "\\", "匿名"],
        datecr=DATES,
        date_asap=DATES,
        salesdate=[*DATES, *[None] * 30],
        cancelsale=FLAGS,
        sold_tr=amounts,
        sold_mt=amounts,
        sold_tr_rev=amounts,
        sold_mt_rev=amounts,
        mortgage=FLAGS,
        hasform=FLAGS,
        hasapp=FLAGS,
        dnc=FLAGS,
        lead_group=[*MISSING, "47", "47", "12,55", "147.0", "12"],
        lastdispo=OUTCOMES,
        resort_name=PLACES,
        reserveuser=[*MISSING, "SYSTEM", "system", "j", "jd", "JOHND", "émiló🌴"],
    )


def _make_activity(rng, pools):
    rows = _rows(
        rng,
        "dispid",
        [*range(1200), *rng.choices(range(1200), k=500)],
        dealid=pools["lead"],
        userid=[None, 0, 1, 2, 3, 4, 5, 77],
        dispo=OUTCOMES,
        dispo_date=DATES,
        time_est=[
            *MISSING,
            "00:00:00",
            "23:59:59",
            "24:00:00",
            "9:05",
            "09:60:00",
            "10:00:00\n",
        ],
        description=[
            *MISSING,
            "left a message",
            "LEFT A MESSAGE",
            'said "yes",\nbooked',
            "123",
        ],
    )
    return _assign_loads(rng, "dispid", rows)


def _make_cases(rng, pools):
    def make_segment():
        fields = [rng.choice(LABELS), rng.choice(CASE_DATES), "20180101"]
        return ",".join(
            field or "" for field in fields[: rng.choice([1, 2, 2, 2, 2, 3])]
        )

    histories = [
        "|".join(make_segment() for _ in range(rng.randrange(1, 9))) for _ in range(14)
    ]
    return _rows(
        rng,
        "propertyid",
        range(40),
        status=[None, "2", "3", "3", "10", "10", "1j", "1D", "1d", "0"],
        statusarray=[*MISSING, "x", "|", "🌴", *histories],
        startdate=CASE_DATES,
        doc_date=CASE_DATES,
        mt_tr=[None, "TRANSFER", "TRANSFER", "transfer", "MORTGAGE"],
        resortfamily=[
            *MISSING,
            "sun's edge",
            " SUN'S EDGE\u00a0",
            "île-verte 2b",
            "\t",
        ],
        email=pools["email"],
        phone1=pools["phone"],
        phone2=MISSING,
        client=NAMES,
        lastdispo=OUTCOMES,
    )


def _make_case_log(rng, pools):
    rows = [
        row
        for log_name in ("admin", "stage")
        for row in _rows(
            rng,
            "entry_id",
            range(200),
            log_name=[log_name],
            propertyid=pools["case"],
            dispo=LABELS,
            log_date=CASE_DATES,
        )
    ]
    return _add_duplicates(rng, rows)


def _make_vendor_addresses(rng, pools):
    rows = _rows(
        rng,
        "dealid",
        rng.choices(pools["lead"], k=45),
        email_address=pools["email"],
        phone=pools["phone"],
        returned_address=STREETS,
        returned_city=PLACES,
        returned_state=PLACES,
        returned_zip=ZIPS,
        returned_first_name=NAMES,
        returned_last_name=NAMES,
    )
    return _add_duplicates(rng, rows)


def _make_inbound_records(rng, pools):
    return _rows(
        rng,
        "record_id",
        range(600),
        feed=[
            "webhook",
            "webhook",
            "form",
            "form_lead",
            "tv_call",
            "incident",
            "other",
        ],
        submitted_at=_make_boundary_timestamps(),
        dealid=pools["lead"],
        full_name=NAMES,
        phone=pools["phone"],
        email=[*pools["email"], "new@mail.example"],
        utm_source=TAGS,
        utm_ad_group=[*TAGS, "google", " Google", "#1", "E\u0301TE\u0301"],
        mfee=[
            *COUNTS,
            "$1,200.50-$1,500",
            "approx. 900",
            "900 to 1400",
            "0007",
            "٣٣",
            "750",
        ],
    )


def _campaigns(rng):
    return _rows(
        rng,
        "entry_id",
        range(45),
        channel=["email", "email", "sms", "sms", "mail", "mail", "fax"],
        campaign_name=[
            *MISSING,
            "Nov Certificate",
            "nov certificate",
            "Winter",
            "Émile",
            "Zed",
        ],
        email_id=[None, *range(8)],
        category_id=COUNTS,
        subject=TAGS,
        read_count=COUNTS,
        sent_count=COUNTS,
        send_date=[None, "tbd", "20190107", "20190107.0", "20190101", "20181104"],
        filename=[None, "", "a.csv", "A.csv", "b c.csv", "never.csv"],
        sms_version=[*MISSING, "A"],
        sms_image=[None],
        sms_text=[None, "Hi"],
        list_group=[*MISSING, "CRM"],
    )


def _sends(rng, pools):
    engagement = {
        "date_sent": _make_boundary_timestamps(),
        "is_read": [None, "0", "1", "1", "1.0"],
        "date_read": _make_boundary_timestamps(),
        "open_source": TAGS,
        "open_count": COUNTS,
        "last_opened": _make_boundary_timestamps(),
        "copy_id": TAGS,
    }
    initial_rows = _rows(
        rng,
        "send_id",
        [*range(400), *range(40)],
        email_id=[None, *range(9)],
        email_address=[*pools["email"], *["lead4@mail.example"] * 40],
        **engagement,
    )
    updated_rows = [
        {**row, **{name: rng.choice(pool) for name, pool in engagement.items()}}
        for row in rng.choices(initial_rows, k=200)
    ]
    return _assign_loads(rng, "send_id", initial_rows + updated_rows)


def _make_aliases():
    rules = [
        ("stage", "2", "Welcome"),
        ("stage", "2", "Closed"),
        ("stage", "3", "Estoppel"),
        ("stage", "10", "Closed"),
        ("stage", "1b", "Execution"),
        ("stage", "Doc Date", "Inventory"),
        ("stage", "", "Transferred"),
        ("stage", "a note", "No Stage"),
        ("brand", "Site", "Brand A"),
        ("brand", "Site", "Brand B"),
        ("brand", "Welcome", "Hold"),
        ("brand", "", "Blank"),
    ]
    return [
        {"alias_id": alias_id, "kind": kind, "raw_text": text, "mapped_to": target}
        for alias_id, (kind, text, target) in reversed(list(enumerate(rules)))
    ]
