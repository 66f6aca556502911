"""DuckDB SQL reference implementations of the lead jobs, run against the dumps."""

from leadmill.functions.sql_spec import (
    clean_email_sql,
    contains_pattern_sql,
    clean_phone_sql,
    tag,
    with_names_sql,
    parse_date_sql,
)
from leadmill.plans.calls.sql_spec import (
    CLASSIFIED_CALLS_SQL,
    CONTACT_TYPE_COUNTS_SQL,
    CURRENT_CALLS_SQL,
    LAST_AGENTS_SQL,
)
from leadmill.plans.graph.sql_spec import CONTACTS_SQL, TOUCHES_SQL

CONTACT_POINTS_SQL = f"""
SELECT dealid, {clean_email_sql("email_address")} AS email, {clean_phone_sql("home_phone")} AS home_phone,
       {clean_phone_sql("secondary_phone")} AS secondary_phone,
       nullif(regexp_extract(lastdispo, '^[A-Za-z09]*[^-]'), '') AS outcome_code
FROM deals"""

CLIENT_NAMES_SQL = f"""
SELECT dealid, full_name, first_name, last_name
FROM ({with_names_sql("SELECT dealid, client_name FROM deals", "client_name")})"""

_AD_NETWORK_PATTERN = "google|bing|youtube|msn|adroll|linkedin"

LEAD_CHANNELS_SQL = f"""
SELECT dealid, brand, medium,
  CASE WHEN hearduson <> '' THEN
         CASE WHEN {contains_pattern_sql("hearduson", "RADIO|Radio|radio")} THEN 'Radio'
              WHEN {contains_pattern_sql("hearduson", "ONLINE SEARCH|Online Search")} THEN 'PPC'
              WHEN {contains_pattern_sql("hearduson", "FACEBOOK|Facebook|facebook")} THEN 'Facebook'
              WHEN {contains_pattern_sql("hearduson", "TV|Tv|tv")} THEN 'TV' ELSE 'Other' END
       WHEN utm_campaign LIKE '%chatbot%' THEN 'Facebook Messenger'
       WHEN utm_source <> '' THEN
         CASE WHEN utm_source LIKE '%facebook%' THEN 'Facebook'
              WHEN {contains_pattern_sql("utm_source", _AD_NETWORK_PATTERN)} THEN 'PPC'
              WHEN utm_source LIKE '%bbb%' THEN 'BBB' ELSE 'Other' END
       WHEN sub_source LIKE '%facebook inbound call%' THEN 'FB Call'
       WHEN sub_source LIKE '%refer%' THEN 'Referral'
       WHEN {contains_pattern_sql("sub_source", "facebook|fb")} THEN 'Facebook'
       WHEN {contains_pattern_sql("sub_source", f"online search|keywordcampaign|{_AD_NETWORK_PATTERN}")} THEN 'PPC'
       WHEN sub_source LIKE '%tv%' THEN 'TV'
       WHEN sub_source LIKE '%bbb%' THEN 'BBB'
       WHEN sub_source LIKE '%radio%' THEN 'Radio' ELSE medium END AS source,
  sub_source, hearduson, utm_campaign, utm_source, utm_medium
FROM (SELECT dealid,
             coalesce((SELECT arg_min(mapped_to, alias_id) FROM label_aliases
                       WHERE kind = 'brand' AND raw_text = lead_source), lead_source) AS brand,
             CASE WHEN lower(lead_source) LIKE '%facebook%' THEN 'Facebook'
                  WHEN lower(lead_source) LIKE '%call%' THEN 'Inbound Call'
                  ELSE 'Organic / Untracked' END AS medium,
             coalesce(lower(sub_source), '') AS sub_source, coalesce(hearduson, '') AS hearduson,
             {tag("utm_campaign")} AS utm_campaign, {tag("utm_source")} AS utm_source,
             {tag("utm_medium")} AS utm_medium
      FROM deals)"""

LEAD_MART_SQL = f"""
SELECT dealid, d.status, p.email, p.home_phone, p.secondary_phone, brand, source, o.sub_source,
       c.datecr, c.date_asap, c.salesdate, d.cancelsale, utm_term, o.utm_campaign, o.utm_source,
       o.utm_medium, utm_content, o.hearduson, sold_tr + sold_mt AS total_sold, days,
       (c.salesdate IS NOT NULL)::INT AS was_sold, hasform, hasapp, state
FROM deals d JOIN ({CONTACT_POINTS_SQL}) p USING (dealid)
JOIN ({LEAD_CHANNELS_SQL}) o USING (dealid) JOIN ({CONTACTS_SQL}) c USING (dealid)"""

LEAD_METRICS_SQL = f"""
SELECT dealid, datecr - date_asap AS reapply_gap, coalesce(reapply_gap < 0, false) AS reapplied,
       to_base64(encode(dealid::VARCHAR)) AS link_key, calls
FROM ({CONTACTS_SQL})
LEFT JOIN (SELECT dealid, count(*) AS calls FROM ({CURRENT_CALLS_SQL}) GROUP BY 1) USING (dealid)"""

LEAD_COUNTIES_SQL = """
SELECT dealid, zip5, county
FROM (SELECT dealid, nullif(regexp_extract(zip_code, '^[0-9]{5}'), '') AS zip5 FROM deals)
LEFT JOIN zip_county ON zip = zip5
QUALIFY row_number() OVER (PARTITION BY dealid ORDER BY row_no) = 1"""

AGENT_DISPLAY_NAMES_SQL = """
SELECT dealid, reserveuser,
       CASE WHEN reserveuser IS NULL OR reserveuser = 'SYSTEM' OR length(reserveuser) < 2
            THEN 'Taylor M.'
            ELSE upper(reserveuser[1]) || lower(reserveuser[2:-2]) || ' '
                 || upper(reserveuser[-1]) || '.' END AS display_name
FROM deals"""

TV_CALL_LEADS_SQL = f"""
SELECT dealid, p.home_phone, client_name, status, lead_source, {parse_date_sql("datecr")} AS datecr,
       dealid = min(dealid) OVER (PARTITION BY p.home_phone) AS is_first
FROM deals JOIN ({CONTACT_POINTS_SQL}) p USING (dealid)
WHERE p.home_phone IN (SELECT {clean_phone_sql("phone")} FROM inbound_records WHERE feed = 'tv_call')"""

INCIDENT_CONTACTS_SQL = """
SELECT propertyid, email, phone1, client, phone2, status, lastdispo FROM property_cases
WHERE email <> '' AND email IN (SELECT email FROM inbound_records WHERE feed = 'incident')"""

_SIGN_UPS_SQL = f"""
SELECT record_id, full_name AS typed, {clean_phone_sql("phone")} AS phone, {clean_email_sql("email")} AS email
FROM inbound_records WHERE feed = 'form_lead'"""

FORM_SIGN_UPS_SQL = f"""
SELECT record_id, full_name, phone, email, first_name, last_name
FROM ({with_names_sql(_SIGN_UPS_SQL, "typed")}) WHERE email IS NOT NULL"""

FORM_FEES_SQL = """
SELECT record_id, dealid, mfee,
       try_cast(split_part(regexp_replace(split_part(mfee, '-', 1), '[^0-9.]', '', 'g'), '.', 1)
                AS BIGINT) AS fee
FROM inbound_records WHERE feed = 'form'"""

AD_GROUPS_SQL = """
SELECT DISTINCT nullif(utm_ad_group, '') AS utm_ad_group
FROM inbound_records WHERE feed = 'webhook'"""

REAPPLIED_SOURCES_SQL = f"""
SELECT c.dealid, c.datecr, c.date_asap, record_id, submitted_at,
       {tag("d.utm_source")} AS old_utm_source,
       CASE WHEN record_id IS NOT NULL THEN {tag("w.utm_source")} END AS new_utm_source,
       utm_ad_group
FROM ({CONTACTS_SQL}) c JOIN deals d ON d.dealid = c.dealid
LEFT JOIN inbound_records w ON feed = 'webhook' AND w.dealid = c.dealid
  AND submitted_at::DATE > c.datecr AND submitted_at::DATE <= c.date_asap
WHERE c.date_asap > c.datecr
QUALIFY row_number() OVER (PARTITION BY c.dealid ORDER BY submitted_at DESC, record_id DESC) = 1"""

CHANNEL_FUNNEL_SQL = f"""
WITH calls AS ({CLASSIFIED_CALLS_SQL})
SELECT CASE grouping(brand, source, created_month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'source' WHEN 3 THEN 'brand' ELSE 'all' END AS grain,
       brand, source, created_month, count(*) AS leads, count(*) FILTER (was_reached) AS reached,
       count(*) FILTER (was_booked) AS booked, count(salesdate) AS sold,
       count(salesdate) FILTER (was_cancelled) AS cancelled,
       coalesce(sum(revenue) FILTER (salesdate IS NOT NULL AND NOT was_cancelled), 0)::BIGINT
         AS revenue,
       count(salesdate) / nullif(count(*), 0) AS sale_rate
FROM (SELECT brand, source, date_trunc('month', datecr)::DATE AS created_month, salesdate, revenue,
             {contains_pattern_sql("cancelsale", "1")} AS was_cancelled,
             dealid IN (SELECT dealid FROM calls WHERE contact_type = 'Contacted') AS was_reached,
             dealid IN (SELECT dealid FROM calls WHERE outcome LIKE '%apset%') AS was_booked
      FROM ({CONTACTS_SQL}) JOIN ({LEAD_CHANNELS_SQL}) USING (dealid))
GROUP BY ROLLUP (brand, source, created_month)"""

COHORT_SALES_SQL = f"""
SELECT date_trunc('month', datecr)::DATE AS cohort_month, horizon_days, count(*) AS leads,
       count(*) FILTER (old_enough) AS observed,
       count(*) FILTER (old_enough AND salesdate - datecr BETWEEN 0 AND horizon_days) AS sold,
       sold / nullif(observed, 0) AS sale_rate
FROM (SELECT *, datecr + horizon_days <= DATE '2019-01-31' AS old_enough
      FROM (SELECT *, unnest([7, 30, 60, 90, 180, 365]) AS horizon_days FROM ({CONTACTS_SQL})))
WHERE datecr IS NOT NULL GROUP BY 1, 2"""

SPEED_TO_FIRST_CALL_SQL = f"""
WITH calls AS ({CURRENT_CALLS_SQL})
SELECT source,
       CASE WHEN wait IS NULL THEN 'never' WHEN wait > 30 THEN '31+' WHEN wait > 7 THEN '8-30'
            WHEN wait > 1 THEN '2-7' ELSE wait::VARCHAR END AS wait_band,
       count(*) AS leads, count(salesdate) AS sold, sold / leads AS sale_rate,
       avg(wait) AS mean_wait
FROM (SELECT source, salesdate,
             (SELECT min(call_date) FROM calls WHERE calls.dealid = m.dealid
              AND call_date >= m.datecr AND contact_type <> 'Admin') - datecr AS wait
      FROM ({LEAD_MART_SQL}) m WHERE datecr IS NOT NULL)
GROUP BY 1, 2"""

LEAD_OVERVIEW_SQL = f"""
SELECT dealid, brand, source, datecr, salesdate, coalesce(admin, 0) AS admin,
       coalesce(contacted, 0) AS contacted, coalesce(not_contacted, 0) AS not_contacted,
       call_date AS last_call_date, agent_first, agent_last,
       count(*) FILTER (channel = 'email') AS email_touches,
       count(*) FILTER (channel = 'sms') AS sms_touches,
       count(*) FILTER (channel = 'mail') AS mail_touches, max(sent_at) AS last_touch_at
FROM ({LEAD_MART_SQL}) LEFT JOIN ({CONTACT_TYPE_COUNTS_SQL}) USING (dealid)
LEFT JOIN ({LAST_AGENTS_SQL}) USING (dealid) LEFT JOIN ({TOUCHES_SQL}) USING (dealid)
GROUP BY ALL"""

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT * FROM (SELECT DISTINCT dealid, unnest([email, home_phone, secondary_phone]) AS contact
                 FROM ({CONTACT_POINTS_SQL}))
  QUALIFY count(*) OVER (PARTITION BY contact) <= 25),
link AS (SELECT DISTINCT x.dealid AS a, y.dealid AS b FROM held x JOIN held y USING (contact)),
reach(origin, dealid) AS (
  SELECT dealid, dealid FROM deals WHERE dealid NOT IN (SELECT a FROM link WHERE b < a)
  UNION
  SELECT origin, b FROM reach JOIN link ON a = dealid)
SELECT dealid, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY dealid"""

MERGED_RECORDS_SQL = f"""
SELECT cluster_id, count(*) AS leads, arg_min(nullif(client_name, ''), dealid) AS client_name,
       arg_min(c.email, dealid) AS email, arg_min({clean_phone_sql("home_phone")}, dealid) AS home_phone,
       min(c.datecr) AS first_created, max(c.salesdate) AS last_sale,
       bool_or({contains_pattern_sql("dnc", "1")}) AS opted_out, sum(revenue)::BIGINT AS revenue
FROM ({IDENTITY_CLUSTERS_SQL}) JOIN deals USING (dealid) JOIN ({CONTACTS_SQL}) c USING (dealid)
GROUP BY cluster_id"""

NEAR_DUPLICATES_SQL = """
WITH addressee AS (
  SELECT dealid, zip_code[1:5] AS zip5,
         lower(regexp_replace(client_name, '[^A-Za-z0-9]', '', 'g')) AS name,
         lower(regexp_replace(street_address, '[^A-Za-z0-9]', '', 'g')) AS street
  FROM deals
  WHERE length(name) >= 6 AND length(street) >= 6 AND regexp_matches(zip_code, '^[0-9]{5}')
    AND NOT regexp_matches(street, 'willprovide|refused'))
SELECT a.dealid AS dealid_a, b.dealid AS dealid_b,
       levenshtein(a.name, b.name)::INT AS name_distance,
       levenshtein(a.street, b.street)::INT AS street_distance
FROM addressee a JOIN addressee b ON a.zip5 = b.zip5 AND a.dealid < b.dealid
WHERE name_distance <= 2 AND street_distance <= 2"""

CONTACT_VALUE_COUNTS_SQL = f"""
SELECT field, contact_value, count(*) AS leads
FROM (SELECT unnest(['email', 'home_phone', 'street']) AS field,
             unnest([{clean_email_sql("email_address")}, {clean_phone_sql("home_phone")}, lower(street_address)])
               AS contact_value
      FROM deals)
WHERE contact_value <> '' GROUP BY ALL"""

SALES_BY_FEE_BAND_SQL = f"""
SELECT list_max(list_filter([0, 500, 750, 1000, 1500, 2000, 3000], lambda low: low <= fee))
         AS fee_from,
       count(*) AS leads, count(salesdate) AS sold, sold / leads AS sale_rate,
       coalesce(sum(revenue) FILTER (salesdate IS NOT NULL AND NOT cancelled), 0)::BIGINT AS revenue
FROM (SELECT dealid, salesdate, revenue FROM ({CONTACTS_SQL}))
JOIN (SELECT dealid, {contains_pattern_sql("cancelsale", "1")} AS cancelled FROM deals) USING (dealid)
LEFT JOIN (
  SELECT dealid, arg_max(try_cast(replace(amount, ',', '') AS BIGINT), record_id) AS fee
  FROM (SELECT *, regexp_extract(mfee, '[0-9]+(,[0-9][0-9][0-9])*') AS amount
        FROM inbound_records WHERE feed = 'form')
  GROUP BY 1) USING (dealid)
GROUP BY 1"""

TV_ADVERT_RESPONSE_SQL = f"""
WITH lead AS ({LEAD_MART_SQL}),
caller AS (
  SELECT {clean_phone_sql("phone")} AS number, min(submitted_at)::DATE AS rang_on, count(*) AS rings
  FROM inbound_records WHERE feed = 'tv_call' GROUP BY 1)
SELECT date_trunc('week', rang_on)::DATE AS call_week, sum(rings)::BIGINT AS calls,
       count(*) AS callers, count(*) FILTER (number IN (SELECT home_phone FROM lead)) AS in_crm,
       count(*) FILTER (EXISTS (SELECT 1 FROM lead WHERE home_phone = number AND datecr < rang_on))
         AS known_before,
       count(*) FILTER (EXISTS (SELECT 1 FROM lead WHERE home_phone = number
                                AND salesdate >= rang_on)) AS bought
FROM caller WHERE number IS NOT NULL AND rang_on IS NOT NULL GROUP BY 1"""
