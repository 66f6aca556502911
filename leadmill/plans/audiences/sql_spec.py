"""Reference DuckDB SQL for the audience lists and their funnels, computed from the dumps."""

from leadmill.functions.sql_spec import (
    contains_pattern_sql,
    clean_phone_sql,
    title,
    parse_date_sql,
)
from leadmill.plans.calls.sql_spec import LAST_AGENTS_SQL
from leadmill.plans.leads.sql_spec import (
    CLIENT_NAMES_SQL,
    CONTACT_POINTS_SQL,
    NEAR_DUPLICATES_SQL,
)

_LEADS_SQL = f"""
SELECT dealid, status, lead_group, dnc, lastdispo, outcome_code, email, p.home_phone, first_name,
       {parse_date_sql("datecr")} AS datecr, {parse_date_sql("date_asap")} AS date_asap, {parse_date_sql("salesdate")} AS salesdate
FROM deals JOIN ({CONTACT_POINTS_SQL}) p USING (dealid) JOIN ({CLIENT_NAMES_SQL}) USING (dealid)"""

_CHECK_CONDITIONS = {
    "initial": "true",
    "valid_email": "email IS NOT NULL",
    "valid_phone": "home_phone IS NOT NULL",
    "unsold": "salesdate IS NULL",
    "not_terminated": "NOT regexp_matches(outcome_code, 'DNC|WRONG|GOTRID|AWC|CANT|NIT')",
    "in_group": contains_pattern_sql("lead_group", "47|55"),
    "not_opted_out": f"NOT {contains_pattern_sql('dnc', '1')}",
    "eligible_status": contains_pattern_sql("status", "1|2"),
    "has_agent": "dealid IN (SELECT dealid FROM last_agent)",
}
_FUNNEL_STEPS = {
    "email": (
        "initial",
        "valid_email",
        "unsold",
        "not_terminated",
        "in_group",
        "merged",
        "not_opted_out",
        "eligible_status",
        "has_agent",
    ),
    "sms": (
        "initial",
        "valid_phone",
        "not_terminated",
        "merged",
        "not_opted_out",
        "eligible_status",
        "in_group",
        "has_agent",
    ),
}


def _build_step_sql(step: str, source_cte: str, contact_column: str) -> str:
    if step != "merged":
        return f"SELECT * FROM {source_cte} WHERE {_CHECK_CONDITIONS[step]}"
    first_value_columns = ("email", "home_phone", "datecr", "date_asap", "first_name")
    aggregates = [
        f"arg_min({column}, dealid) AS {column}" for column in first_value_columns
    ] + [
        f"string_agg(nullif({column}, ''), ', ' ORDER BY dealid) AS {column}"
        for column in ("status", "lead_group", "dnc")
    ]
    return f"SELECT min(dealid) AS dealid, {', '.join(aggregates)} FROM {source_cte} m GROUP BY m.{contact_column}"


def _build_funnel_ctes(channel: str, contact_column: str) -> str:
    """Build one CTE per funnel step, named <channel>_<step>."""
    cte_names = ["lead", *(f"{channel}_{step}" for step in _FUNNEL_STEPS[channel])]
    return ", ".join(
        f"{cte_name} AS ({_build_step_sql(step, source_cte, contact_column)})"
        for step, source_cte, cte_name in zip(
            _FUNNEL_STEPS[channel], cte_names, cte_names[1:]
        )
    )


_AUDIENCE_CTES = f"""
WITH lead AS ({_LEADS_SQL}), last_agent AS ({LAST_AGENTS_SQL}), {_build_funnel_ctes("email", "email")},
     {_build_funnel_ctes("sms", "home_phone")}"""

EMAIL_AUDIENCE_SQL = f"""{_AUDIENCE_CTES}
SELECT dealid, email, home_phone, datecr, date_asap, agent_first || ' ' || agent_last AS agent_full,
       agent_first, agent_last, first_name, status AS statuses, lead_group AS lead_groups
FROM email_has_agent JOIN last_agent USING (dealid)"""

SMS_AUDIENCE_SQL = f"""{_AUDIENCE_CTES}
SELECT dealid, home_phone, datecr, date_asap, agent_first, agent_last, first_name,
       status AS statuses
FROM sms_has_agent JOIN last_agent USING (dealid)"""

AUDIENCE_FUNNELS_SQL = _AUDIENCE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{channel}' AS channel, {step_number} AS step, '{step}' AS step_name, count(*) AS rows_left
    FROM {channel}_{step}"""
    for channel, steps in _FUNNEL_STEPS.items()
    for step_number, step in enumerate(steps, 1)
)

SEGMENT_LEADS_SQL = f"""
SELECT dealid, status, lead_group, outcome_code, email, home_phone FROM ({_LEADS_SQL})
WHERE {_CHECK_CONDITIONS["not_opted_out"]} AND {_CHECK_CONDITIONS["unsold"]} AND {_CHECK_CONDITIONS["not_terminated"]}
  AND {_CHECK_CONDITIONS["eligible_status"]} AND {_CHECK_CONDITIONS["in_group"]}"""

OPT_OUT_LEAKS_SQL = _AUDIENCE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{channel}' AS channel, {contact_column} AS contact, a.dealid, count(*) AS opted_out_leads,
           min(lead.dealid) AS first_opted_out
    FROM {channel}_has_agent a JOIN lead USING ({contact_column})
    WHERE lead.dnc LIKE '%1%' OR lead.lastdispo ILIKE '%dnc%' GROUP BY 1, 2, 3"""
    for channel, contact_column in (("email", "email"), ("sms", "home_phone"))
)

_POSTAL_CTES = f"""
WITH eligible AS (SELECT * FROM deals JOIN ({CLIENT_NAMES_SQL}) USING (dealid)
                  WHERE {contains_pattern_sql("status", "1|2|5a")}),
     vendor AS (SELECT * FROM vendor_addresses SEMI JOIN eligible USING (dealid)
                WHERE returned_address <> '' AND email_address <> '')"""


def _not_in_vendor_sql(lead_key: str, vendor_key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM vendor v WHERE ({vendor_key}) = ({lead_key}))"


_POSTAL_FILTERS = {
    "eligible": "true",
    "vendor_id": _not_in_vendor_sql("e.dealid", "v.dealid"),
    "no_street": "street_address <> ''",
    "placeholder_street": "NOT regexp_matches(lower(street_address), 'will provide|refused')",
    "region": """city <> '' AND state <> ''
                 AND NOT regexp_matches(city || ' ' || state, 'Canada|CANADA|canada')""",
    "home_phone": _not_in_vendor_sql(
        clean_phone_sql("e.home_phone"), clean_phone_sql("v.phone")
    ),
    "secondary_phone": _not_in_vendor_sql(
        clean_phone_sql("e.secondary_phone"), clean_phone_sql("v.phone")
    ),
    "email": _not_in_vendor_sql("lower(e.email_address)", "lower(v.email_address)"),
    "street": _not_in_vendor_sql(
        "lower(e.street_address)", "lower(v.returned_address)"
    ),
}

VENDOR_LETTERS_SQL = f"""{_POSTAL_CTES}
SELECT dealid, status, full_name, first_name, last_name, {title("returned_address")} AS address,
       {title("returned_city")} AS city, returned_state AS state, returned_zip AS zip,
       {title("returned_first_name")} AS vendor_first_name,
       {title("returned_last_name")} AS vendor_last_name, client_name
FROM vendor JOIN eligible USING (dealid)"""

CRM_LETTERS_SQL = f"""{_POSTAL_CTES}
SELECT dealid, status, client_name, full_name, first_name, last_name,
       {title("street_address")} AS street_address, city, state, zip_code
FROM eligible e WHERE {" AND ".join(_POSTAL_FILTERS.values())}"""

HOUSEHOLD_LETTERS_SQL = f"""
WITH RECURSIVE letter AS ({CRM_LETTERS_SQL}),
link AS (SELECT unnest([dealid_a, dealid_b]) AS a, unnest([dealid_b, dealid_a]) AS b
         FROM ({NEAR_DUPLICATES_SQL})),
reach(dealid, member) AS (
  SELECT dealid, dealid FROM letter
  UNION
  SELECT dealid, b FROM reach JOIN link ON a = member WHERE b IN (SELECT dealid FROM letter))
SELECT * FROM letter
JOIN (SELECT dealid, count(*) AS household_leads FROM reach GROUP BY 1 HAVING min(member) = dealid)
  USING (dealid)"""

POSTAL_FUNNEL_SQL = _POSTAL_CTES + " UNION ALL ".join(
    f"""
    SELECT {step_number} AS step, '{step}' AS step_name, count(*) AS leads,
           count(DISTINCT coalesce(lower(street_address), '')) AS streets,
           count(DISTINCT coalesce({clean_phone_sql("home_phone")}, '')) AS phones,
           count(DISTINCT coalesce(lower(email_address), '')) AS emails
    FROM eligible e WHERE {" AND ".join(list(_POSTAL_FILTERS.values())[: step_number + 1])}"""
    for step_number, step in enumerate(_POSTAL_FILTERS)
)
