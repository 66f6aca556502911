"""DuckDB SQL reference queries for the graph tables and reports, run against the raw dumps."""

from leadmill.functions.sql_spec import (
    clean_email_sql,
    truncate_decimal_sql,
    parse_date_sql,
)

CONTACTS_SQL = f"""
SELECT *, abs(salesdate - date_asap) AS days
FROM (SELECT dealid, status, cancelsale, {clean_email_sql("email_address")} AS email,
             {parse_date_sql("datecr")} AS datecr, {parse_date_sql("date_asap")} AS date_asap,
             {parse_date_sql("salesdate")} AS salesdate,
             coalesce(sold_tr_rev, 0) + coalesce(sold_mt_rev, 0) AS revenue
      FROM deals)"""

OUTCOME_TYPES_SQL = """
SELECT lower(dispo) AS outcome, min(loaded_at) AS first_loaded_at
FROM activity WHERE dispo <> '' GROUP BY 1"""


def _build_call_edges_sql(sort_direction: str) -> str:
    return f"""
    SELECT dealid, lower(dispo) AS outcome, dispid, {parse_date_sql("dispo_date")} AS call_date, userid
    FROM activity WHERE dispo <> '' AND dealid IN (SELECT dealid FROM deals)
    QUALIFY row_number() OVER (PARTITION BY dealid, lower(dispo), dispid
                               ORDER BY loaded_at {sort_direction}) = 1"""


FIRST_CALL_EDGES_SQL = _build_call_edges_sql("ASC")
CALL_EDGES_SQL = _build_call_edges_sql("DESC")

CAMPAIGNS_SQL = f"""
SELECT entry_id AS campaign_id, channel, campaign_name,
       CASE WHEN channel = 'sms' THEN {parse_date_sql("send_date")} END AS campaign_date,
       CASE WHEN channel = 'sms' THEN sms_version END AS sms_version,
       CASE WHEN channel = 'email' THEN email_id END AS email_id,
       CASE WHEN channel = 'email' THEN subject END AS subject,
       CASE WHEN channel = 'email' THEN {truncate_decimal_sql("category_id")} END AS category_id,
       CASE WHEN channel = 'email' THEN {truncate_decimal_sql("read_count")} END AS read_count,
       CASE WHEN channel = 'email' THEN {truncate_decimal_sql("sent_count")} END AS sent_count
FROM campaigns WHERE entry_id IN (
  SELECT min(entry_id) FROM campaigns WHERE channel = 'email' AND email_id IS NOT NULL
  GROUP BY email_id
  UNION ALL
  SELECT min(entry_id) FROM campaigns WHERE channel = 'mail' AND campaign_name IS NOT NULL
  GROUP BY campaign_name
  UNION ALL
  SELECT min(entry_id) FROM campaigns WHERE channel = 'sms' AND campaign_name IS NOT NULL
  GROUP BY campaign_name, send_date, sms_version, sms_image, sms_text)"""

_LIST_TOUCHES_SQL = f"""
SELECT DISTINCT dealid, campaign_id, channel, ({parse_date_sql("m.send_date")})::TIMESTAMP AS sent_at,
       NULL::BIGINT AS send_id, CASE WHEN channel = 'mail' THEN m.list_group END AS list_group
FROM campaigns m JOIN ({CAMPAIGNS_SQL}) c USING (channel, campaign_name)
JOIN list_recipients USING (filename)
WHERE channel IN ('sms', 'mail') AND dealid IN (SELECT dealid FROM deals)"""

SMS_TOUCHES_SQL = f"""
SELECT dealid, campaign_id, sent_at FROM ({_LIST_TOUCHES_SQL}) WHERE channel = 'sms'"""

MAIL_TOUCHES_SQL = f"""
SELECT dealid, campaign_id, list_group, sent_at FROM ({_LIST_TOUCHES_SQL}) WHERE channel = 'mail'"""

EMAIL_ENGAGEMENT_SQL = f"""
SELECT dealid, campaign_id, send_id, date_sent AS sent_at, is_read, date_read, open_source,
       {truncate_decimal_sql("open_count")} AS open_count, last_opened, copy_id
FROM email_sends JOIN ({CAMPAIGNS_SQL}) USING (email_id)
JOIN ({CONTACTS_SQL}) ON email = email_address
QUALIFY row_number() OVER (PARTITION BY dealid, campaign_id, send_id ORDER BY loaded_at DESC) = 1"""

EMAIL_LINKS_SQL = f"SELECT dealid, campaign_id, send_id FROM ({EMAIL_ENGAGEMENT_SQL})"

TOUCHES_SQL = f"""
{_LIST_TOUCHES_SQL}
UNION ALL
SELECT dealid, campaign_id, 'email', sent_at, send_id, NULL FROM ({EMAIL_ENGAGEMENT_SQL})"""

_GRAPH_CTES = f"""
WITH contact AS ({CONTACTS_SQL}), campaign AS ({CAMPAIGNS_SQL}), edge AS ({CALL_EDGES_SQL}),
     touch AS ({TOUCHES_SQL})"""

BUYER_EMAILS_SQL = f"""{_GRAPH_CTES}
SELECT dealid, datecr, salesdate, email,
       coalesce(list(campaign_name ORDER BY campaign_name) FILTER (campaign_name IS NOT NULL), [])
         AS messages,
       count(*) AS touches
FROM contact JOIN touch USING (dealid) JOIN campaign USING (campaign_id, channel)
WHERE salesdate > '2019-01-01' AND salesdate < '2019-01-24' AND channel = 'email'
  AND dealid IN (SELECT dealid FROM edge WHERE outcome = 'sale-sales completed')
GROUP BY 1, 2, 3, 4"""

WON_LEAD_CALLS_SQL = f"""{_GRAPH_CTES}
SELECT dealid, datecr, salesdate, email, count(*) AS calls FROM contact JOIN edge USING (dealid)
WHERE status IN ('6', '7') AND salesdate > '2019-01-01' AND salesdate < '2019-01-24' GROUP BY ALL"""

NEW_LEAD_CALLS_SQL = f"""{_GRAPH_CTES}
SELECT dealid, datecr, count(*) AS calls, (salesdate IS NOT NULL)::INT AS sold,
       cancelsale AS cancel,
       list(outcome ORDER BY call_date NULLS LAST, dispid, outcome) AS outcomes
FROM contact JOIN edge USING (dealid)
WHERE datecr > '2019-01-01' AND datecr < '2019-01-24' GROUP BY ALL"""

CAMPAIGN_CLOSES_SQL = f"""{_GRAPH_CTES}
SELECT dealid, campaign_id, status, salesdate, datecr, date_asap, days, campaign_name, sms_version,
       count(*) AS calls, count(*) FILTER (call_date > '2019-01-07') AS calls_after
FROM (SELECT DISTINCT dealid, campaign_id FROM touch WHERE channel = 'sms')
JOIN campaign USING (campaign_id) JOIN contact USING (dealid) JOIN edge USING (dealid)
WHERE campaign_date = '2019-01-07' AND salesdate = '2019-01-08' GROUP BY ALL"""

_LATEST_TOUCH_WINDOW = (
    "PARTITION BY dealid ORDER BY sent_at DESC NULLS LAST, campaign_id DESC"
)

LAST_MESSAGES_SQL = f"""{_GRAPH_CTES}
SELECT dealid, datecr, date_asap, salesdate, email,
       count(campaign_id) OVER (PARTITION BY dealid) AS messages_sent,
       campaign_name AS last_message, channel AS last_channel
FROM contact LEFT JOIN touch USING (dealid) LEFT JOIN campaign USING (campaign_id, channel)
WHERE status IN ('6', '7') QUALIFY row_number() OVER ({_LATEST_TOUCH_WINDOW}) = 1"""

PERIOD_SALE_CAMPAIGNS_SQL = f"""{_GRAPH_CTES}
SELECT DISTINCT dealid, campaign_id, salesdate, email, campaign_name,
       coalesce(campaign_id = first_value(campaign_id) OVER ({_LATEST_TOUCH_WINDOW}), false) AS is_latest
FROM contact LEFT JOIN touch USING (dealid) LEFT JOIN campaign USING (campaign_id, channel)
WHERE status IN ('6', '7') AND salesdate > '2019-01-01' AND salesdate < '2019-01-26'"""

_IN_RESPONSE_WINDOW = (
    "call_date::TIMESTAMP > sent_at AND call_date::TIMESTAMP < sent_at + INTERVAL 7 DAY"
)

CAMPAIGN_CONVERSIONS_SQL = f"""{_GRAPH_CTES}
SELECT campaign_name, sent_count, count(*) AS conversions
FROM touch JOIN edge USING (dealid) JOIN campaign USING (campaign_id)
WHERE outcome = 'sale-sales completed' AND {_IN_RESPONSE_WINDOW} GROUP BY ALL"""

EMAIL_CAMPAIGN_ENGAGEMENT_SQL = f"""{_GRAPH_CTES}
SELECT campaign_id, count(*) AS touches, count(*) FILTER (is_read = '1') AS read_touches,
       read_touches / touches AS read_rate, count(*) FILTER (answered) AS booked,
       count(*) FILTER (answered AND is_read = '1') AS read_booked,
       avg(epoch(date_read - sent_at) / 3600) FILTER (is_read = '1' AND date_read >= sent_at)
         AS mean_hours_to_read
FROM (SELECT *, EXISTS (SELECT 1 FROM edge WHERE edge.dealid = t.dealid
                        AND outcome LIKE '%apset%' AND {_IN_RESPONSE_WINDOW}) AS answered
      FROM ({EMAIL_ENGAGEMENT_SQL}) t)
GROUP BY campaign_id"""

CAMPAIGN_OUTCOME_PATHS_SQL = f"""{_GRAPH_CTES}
SELECT campaign_id, outcome, count(*) AS paths, count(DISTINCT dealid) AS leads
FROM touch JOIN edge USING (dealid) GROUP BY ALL"""

OPT_OUT_BREACHES_SQL = f"""{_GRAPH_CTES}
SELECT dealid, channel, opted_out_on, count(*) AS breaches, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM touch JOIN (SELECT dealid, min(call_date) AS opted_out_on FROM edge
                 WHERE outcome LIKE 'dnc%' GROUP BY dealid) USING (dealid)
WHERE sent_at::DATE > opted_out_on GROUP BY ALL"""

CONTACT_PRESSURE_SQL = f"""{_GRAPH_CTES}
SELECT dealid, count(*) AS touches, max(pressure) AS peak_touches,
       first(sent_at ORDER BY pressure DESC, sent_at) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY dealid ORDER BY epoch_us(sent_at)
                  RANGE BETWEEN 7 * 86400000000 - 1 PRECEDING AND CURRENT ROW) AS pressure
      FROM touch WHERE sent_at IS NOT NULL)
GROUP BY dealid"""

RESPONSE_LAGS_SQL = f"""{_GRAPH_CTES}
SELECT channel, lag_days, count(*) AS conversions,
       sum(count(*)) OVER (PARTITION BY channel ORDER BY lag_days)
         / sum(count(*)) OVER (PARTITION BY channel) AS share_so_far
FROM (SELECT channel, call_date - sent_at::DATE AS lag_days
      FROM edge LEFT JOIN touch ON touch.dealid = edge.dealid AND sent_at::DATE < call_date
      WHERE outcome = 'sale-sales completed' AND call_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY edge.dealid, dispid
                                 ORDER BY sent_at DESC, campaign_id DESC) = 1)
GROUP BY 1, 2"""

MESSAGE_FATIGUE_SQL = f"""{_GRAPH_CTES},
     sent AS (SELECT dealid, sent_at::DATE AS day FROM touch WHERE sent_at IS NOT NULL),
     send_day AS (
       SELECT DISTINCT dealid, day, count(*) OVER (PARTITION BY dealid ORDER BY day
                RANGE INTERVAL 6 DAY PRECEDING) AS recent_messages
       FROM sent),
     followed AS (
       SELECT recent_messages,
              bool_or(outcome LIKE 'dnc%' AND call_date - day BETWEEN 1 AND 7) AS opts_out,
              bool_or(outcome = 'sale-sales completed' AND call_date - day BETWEEN 1 AND 7) AS buys
       FROM send_day LEFT JOIN edge USING (dealid) GROUP BY dealid, day, recent_messages
       HAVING count(*) FILTER (outcome LIKE 'dnc%' AND call_date <= day) = 0)
SELECT recent_messages, count(*) AS send_days, count(*) FILTER (opts_out) AS opted_out,
       opted_out / send_days AS opt_out_rate, count(*) FILTER (buys) AS converted,
       converted / send_days AS conversion_rate
FROM followed GROUP BY 1"""

EXACT_REACH_SQL = f"""{_GRAPH_CTES}
SELECT 'campaign' AS grain, channel, campaign_id, NULL::DATE AS sent_month, count(*) AS touches,
       count(DISTINCT dealid) AS reach FROM touch GROUP BY channel, campaign_id
UNION ALL
SELECT 'month', channel, NULL, date_trunc('month', sent_at)::DATE, count(*), count(DISTINCT dealid)
FROM touch GROUP BY 2, 4
UNION ALL
SELECT 'channel', channel, NULL, NULL, count(*), count(DISTINCT dealid) FROM touch GROUP BY channel
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT dealid) FROM touch"""

EXACT_OVERLAP_SQL = f"""{_GRAPH_CTES},
     member AS (SELECT DISTINCT campaign_id, dealid FROM touch),
     audience AS (SELECT campaign_id, count(*) AS leads FROM member GROUP BY 1),
     common AS (SELECT a.campaign_id AS id_a, b.campaign_id AS id_b, count(*) AS shared
                FROM member a JOIN member b USING (dealid) GROUP BY 1, 2)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
       coalesce(shared / (a.leads + b.leads - shared), 0) AS jaccard
FROM audience a JOIN audience b ON a.campaign_id < b.campaign_id
LEFT JOIN common ON id_a = a.campaign_id AND id_b = b.campaign_id"""

GRAPH_BY_SALE_MONTH_SQL = f"""{_GRAPH_CTES}
SELECT date_trunc('month', salesdate)::DATE AS sold_month, count(*) AS contacts,
       sum((SELECT count(*) FROM touch WHERE touch.dealid = contact.dealid))::BIGINT AS touches,
       sum((SELECT count(*) FROM edge WHERE edge.dealid = contact.dealid))::BIGINT AS calls
FROM contact GROUP BY 1"""

BUYER_JOURNEYS_SQL = f"""{_GRAPH_CTES},
     step AS (SELECT dealid, sent_at::DATE AS day, channel, NULL AS userid FROM touch
              UNION ALL SELECT dealid, call_date, 'call', userid FROM edge)
SELECT contact.dealid, salesdate, count(*) FILTER (channel = 'email') AS email_touches,
       count(*) FILTER (channel = 'sms') AS sms_touches,
       count(*) FILTER (channel = 'mail') AS mail_touches,
       count(*) FILTER (channel = 'call') AS calls, count(DISTINCT userid) AS agents,
       salesdate - min(day) AS days_worked
FROM contact LEFT JOIN step ON step.dealid = contact.dealid AND day <= salesdate
WHERE salesdate IS NOT NULL GROUP BY 1, 2"""

LEAD_TIMELINES_SQL = f"""{_GRAPH_CTES},
     event AS (
       SELECT dealid, datecr AS event_date, 1 AS kind FROM contact
       UNION ALL BY NAME
       SELECT dealid, sent_at::DATE AS event_date, 2 AS kind, sent_at, campaign_id FROM touch
       UNION ALL BY NAME
       SELECT dealid, call_date AS event_date, 3 AS kind, dispid, outcome FROM edge
       UNION ALL BY NAME
       SELECT dealid, salesdate AS event_date, 4 AS kind FROM contact),
     numbered AS (
       SELECT *, row_number() OVER (PARTITION BY dealid
                   ORDER BY event_date, kind, sent_at, campaign_id, dispid, outcome) AS seq
       FROM event WHERE event_date IS NOT NULL)
SELECT dealid, seq, event_date, ['created', 'touch', 'call', 'sold'][kind] AS event_type,
       campaign_id, dispid, outcome, lag(campaign_id IGNORE NULLS) OVER w AS last_campaign_id,
       event_date - lag(sent_at::DATE IGNORE NULLS) OVER w AS days_since_touch
FROM numbered WINDOW w AS (PARTITION BY dealid ORDER BY seq)"""
