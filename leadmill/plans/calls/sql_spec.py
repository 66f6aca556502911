"""Reference DuckDB SQL for the call reports, computed from the dumps."""

from leadmill.functions.sql_spec import contains_pattern_sql, parse_date_sql

_REFUSAL_PATTERN = (
    "ows|gotrid|cant|notenough|awc|clsrnoap|moveto|custnoap|spanish"
    r"|mtg not qualified \(no fraud\)"
)
_APPOINTMENT_PATTERN = "apset|apconfirmed|aprschld"
_NO_CONTACT_PATTERN = "lms|cbk|email|nas|mbf|nit|dnc|dna|wrong|asm|notwknumb|allbusy"
_ADMIN_PATTERN = (
    "filepayupdate|fileupdate|closer|dupe|oth|callasap|unreserve|2ndfr|rshsale|spam|undocancel"
    "|qarecover|vonurt|taskdone|error|pendingcancel|frchg|holdsale|vocbk|voblowout|votask"
    "|attyupdate|attyvo|temp dnc"
)

_CLASSIFIED_SQL = f"""
SELECT *, lower(nullif(dispo, '')) AS outcome, {parse_date_sql("dispo_date")} AS call_date,
  CASE WHEN outcome IS NULL THEN NULL
       WHEN {contains_pattern_sql("outcome", f"{_REFUSAL_PATTERN}|{_APPOINTMENT_PATTERN}|{_NO_CONTACT_PATTERN}")} THEN 'Fronter'
       WHEN {contains_pattern_sql("outcome", "sale|sentvo-sent to vo|24follow|cancelsave")} THEN 'Closer'
       ELSE 'Other' END AS role,
  CASE WHEN outcome IS NULL THEN NULL
       WHEN {contains_pattern_sql("outcome", f"{_REFUSAL_PATTERN}|nosale|cancelsave")} THEN 'Negative'
       WHEN {contains_pattern_sql("outcome", f"{_APPOINTMENT_PATTERN}|sale|sentvo-sent to vo")} THEN 'Positive'
       ELSE 'Neutral' END AS sentiment,
  CASE WHEN outcome IS NULL THEN NULL
       WHEN {contains_pattern_sql("outcome", f"{_NO_CONTACT_PATTERN}|24follow")} THEN 'Not Contacted'
       WHEN {contains_pattern_sql("outcome", f"{_APPOINTMENT_PATTERN}|{_REFUSAL_PATTERN}|sale|sentvo|cancelsave")} THEN 'Contacted'
       ELSE 'Admin' END AS contact_type
FROM activity"""

CLASSIFIED_CALLS_SQL = f"""
SELECT dispid, dealid, userid, outcome, role, sentiment, contact_type, call_date, loaded_at
FROM ({_CLASSIFIED_SQL})"""

CURRENT_CALLS_SQL = f"""
SELECT * FROM ({_CLASSIFIED_SQL})
QUALIFY row_number() OVER (PARTITION BY dispid ORDER BY loaded_at DESC) = 1"""

CONTACT_TYPE_COUNTS_SQL = f"""
SELECT dealid, nullif(count(*) FILTER (contact_type = 'Admin'), 0) AS admin,
       nullif(count(*) FILTER (contact_type = 'Contacted'), 0) AS contacted,
       nullif(count(*) FILTER (contact_type = 'Not Contacted'), 0) AS not_contacted
FROM ({CURRENT_CALLS_SQL}) WHERE dealid IS NOT NULL AND contact_type IS NOT NULL GROUP BY dealid"""

LAST_AGENTS_SQL = f"""
SELECT dealid, call_date, userid, coalesce(nullif(fname, ''), 'Taylor') AS agent_first,
       coalesce(nullif(lname, ''), 'Taylor') AS agent_last
FROM ({CURRENT_CALLS_SQL}) LEFT JOIN agents USING (userid)
WHERE dealid IS NOT NULL AND outcome IS NOT NULL AND NOT {contains_pattern_sql("outcome", _ADMIN_PATTERN)}
QUALIFY row_number() OVER (PARTITION BY dealid ORDER BY call_date DESC NULLS LAST, dispid DESC) = 1
"""

AGENT_SCORECARD_SQL = f"""
SELECT *, rank() OVER (PARTITION BY call_month ORDER BY completed_sales DESC) AS sales_rank
FROM (SELECT userid, date_trunc('month', call_date)::DATE AS call_month, fname, lname,
             count(*) AS calls, count(DISTINCT dealid) AS leads,
             count(*) FILTER (contact_type = 'Contacted') AS contacted,
             count(*) FILTER (sentiment = 'Positive') AS positive,
             count(*) FILTER (outcome LIKE '%apset%') AS appointments,
             count(*) FILTER (outcome = 'sale-sales completed') AS completed_sales
      FROM ({CURRENT_CALLS_SQL}) LEFT JOIN agents USING (userid)
      WHERE userid IS NOT NULL AND call_date IS NOT NULL GROUP BY ALL)"""

BEST_CALL_TIMES_SQL = f"""
SELECT isodow(call_date)::INT AS call_weekday, time_est[1:2]::INT AS call_hour,
       count(*) AS attempts, count(*) FILTER (contact_type = 'Contacted') AS contacted,
       avg((contact_type = 'Contacted')::INT) AS contact_rate
FROM ({CURRENT_CALLS_SQL})
WHERE contact_type IN ('Contacted', 'Not Contacted') AND call_date IS NOT NULL
  AND regexp_full_match(time_est, '[0-2][0-9]:[0-5][0-9]:[0-5][0-9]') AND time_est < '24'
GROUP BY 1, 2"""

ATTEMPTS_TO_REACH_SQL = f"""
SELECT number AS attempt, count(*) AS calls, count(*) FILTER (reached) AS first_contacts,
       avg(reached::INT) AS contact_rate
FROM (SELECT contact_type = 'Contacted' AS reached, row_number() OVER history AS number
      FROM ({CURRENT_CALLS_SQL})
      WHERE contact_type <> 'Admin' AND dealid IS NOT NULL AND call_date IS NOT NULL
      WINDOW history AS (PARTITION BY dealid ORDER BY call_date, dispid
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      QUALIFY bool_or(reached) OVER history IS NOT true)
GROUP BY 1"""

APPOINTMENT_HANDOFFS_SQL = f"""
WITH dated AS (SELECT * FROM ({CURRENT_CALLS_SQL})
               WHERE dealid IS NOT NULL AND call_date IS NOT NULL)
SELECT fronter_id, closer_id, count(*) AS completed_sales, avg(days) AS mean_days_to_sale
FROM (SELECT a.userid AS fronter_id, s.userid AS closer_id, s.call_date - a.call_date AS days
      FROM dated s LEFT JOIN dated a
        ON a.dealid = s.dealid AND a.call_date <= s.call_date AND a.outcome LIKE '%apset%'
      WHERE s.outcome = 'sale-sales completed'
      QUALIFY row_number() OVER (PARTITION BY s.dispid
                                 ORDER BY a.call_date DESC, a.dispid DESC) = 1)
GROUP BY ALL"""
