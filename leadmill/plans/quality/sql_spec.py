"""Reference DuckDB SQL for the data quality audits, run directly on the dumps."""

from leadmill.functions.sql_spec import clean_email_sql, clean_phone_sql, parse_date_sql
from leadmill.plans.graph.sql_spec import CAMPAIGNS_SQL, CONTACTS_SQL, OUTCOME_TYPES_SQL

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS versions
    FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in (
        ("deals", "dealid"),
        ("activity", "dispid"),
        ("email_sends", "send_id"),
        ("vendor_addresses", "dealid"),
    )
)

NODES_WITHOUT_EMAIL_SQL = f"""
SELECT 'contact' AS node_label, dealid::VARCHAR AS node_key FROM ({CONTACTS_SQL})
WHERE email IS NULL
UNION ALL SELECT 'dispo', outcome FROM ({OUTCOME_TYPES_SQL})
UNION ALL SELECT 'marketing', campaign_id::VARCHAR FROM ({CAMPAIGNS_SQL})"""

UNMAPPED_LABELS_SQL = """
SELECT kind, raw_text, count(*) AS occurrences
FROM (SELECT 'stage' AS kind, dispo AS raw_text FROM case_log
      UNION ALL
      SELECT 'stage', split_part(unnest(string_split(statusarray, '|')[2:]), ',', 1)
      FROM property_cases
      UNION ALL
      SELECT 'brand', lead_source FROM deals) t
WHERE raw_text <> ''
  AND NOT (kind = 'stage' AND raw_text IN ('Sale Date', 'Doc Date', 'Today', 'Hold'))
  AND NOT EXISTS (SELECT 1 FROM label_aliases a
                  WHERE a.kind = t.kind AND t.raw_text IN (a.raw_text, a.mapped_to))
GROUP BY ALL"""

RECIPIENT_FILE_AUDIT_SQL = """
WITH manifest AS (SELECT filename FROM campaigns WHERE channel IN ('sms', 'mail')),
     line AS (SELECT *, dealid IN (SELECT dealid FROM deals) AS known FROM list_recipients),
     counted AS (
       SELECT filename,
         (SELECT count(*) FROM manifest WHERE filename = f.filename) AS manifest_rows,
         (SELECT count(*) FROM line WHERE filename = f.filename) AS line_count,
         (SELECT count(*) FROM line WHERE filename = f.filename AND dealid IS NULL) AS blank_lines,
         (SELECT count(dealid) FROM line WHERE filename = f.filename AND NOT known)
           AS unknown_lines,
         (SELECT count(DISTINCT dealid) FROM line WHERE filename = f.filename AND known)
           AS recipients
       FROM (SELECT filename FROM manifest UNION SELECT filename FROM line) f
       WHERE filename IS NOT NULL)
SELECT filename,
       CASE WHEN line_count = 0 THEN 'missing' WHEN manifest_rows = 0 THEN 'unlisted'
            ELSE 'ok' END AS file_state,
       * EXCLUDE (filename)
FROM counted"""

QUARANTINED_CALLS_SQL = f"""
SELECT * FROM (
  SELECT dispid, dealid, dispo, dispo_date, loaded_at, list_filter([
           CASE WHEN dealid IS NULL THEN 'no_lead' WHEN NOT known THEN 'unknown_lead' END,
           CASE WHEN coalesce(dispo, '') = '' THEN 'no_outcome' END,
           CASE WHEN coalesce(dispo_date, '') = '' THEN 'no_date'
                WHEN {parse_date_sql("dispo_date")} IS NULL THEN 'bad_date' END
         ], lambda reason: reason IS NOT NULL) AS reasons
  FROM (SELECT *, dealid IN (SELECT dealid FROM deals) AS known FROM activity))
WHERE len(reasons) > 0"""

LOAD_CHANGES_SQL = f"""
SELECT loaded_at, sum(copies)::BIGINT AS row_count, count(*) FILTER (version = 1) AS new_calls,
       count(*) FILTER (version > 1 AND content IS DISTINCT FROM earlier) AS changed_calls,
       count(*) FILTER (version > 1 AND content IS NOT DISTINCT FROM earlier) AS unchanged_calls,
       count(*) FILTER (version = 1 AND loaded_at::DATE - call_date > 1) AS late_calls
FROM (SELECT *, row_number() OVER history AS version, lag(content) OVER history AS earlier
      FROM (SELECT dispid, loaded_at, (dealid, userid, dispo, dispo_date) AS content,
                   {parse_date_sql("dispo_date")} AS call_date, count(*) AS copies
            FROM activity GROUP BY ALL)
      WINDOW history AS (PARTITION BY dispid ORDER BY loaded_at))
GROUP BY loaded_at"""

ALIAS_PROPOSALS_SQL = f"""
WITH label AS ({UNMAPPED_LABELS_SQL}),
     alias AS (FROM label_aliases
               QUALIFY alias_id = min(alias_id) OVER (PARTITION BY kind, raw_text)),
     spelled AS (
       SELECT *, regexp_replace(' ' || translate(raw_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') || ' ', ' +', ' ', 'g') AS text
       FROM (SELECT kind, raw_text, alias_id FROM alias
             UNION ALL SELECT kind, raw_text, NULL FROM label)),
     counted AS (
       SELECT kind, raw_text, alias_id, substring(text, place, 3) AS gram, count(*) AS times
       FROM (SELECT *, unnest(range(1, length(text) - 1)) AS place FROM spelled) GROUP BY ALL),
     weighed AS (
       SELECT *, times * (1 + ln((1 + (SELECT count(*) FROM alias WHERE kind = counted.kind))
                                 / (1 + count(alias_id) OVER (PARTITION BY kind, gram)))) AS weight
       FROM counted),
     unit AS (
       SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY kind, raw_text)) AS part
       FROM weighed),
     scored AS (
       SELECT kind, l.raw_text, a.alias_id, round(sum(l.part * a.part), 9) AS score
       FROM unit l JOIN unit a USING (kind, gram)
       WHERE l.alias_id IS NULL AND a.alias_id IS NOT NULL GROUP BY ALL)
SELECT kind, raw_text,
       row_number() OVER (PARTITION BY kind, raw_text ORDER BY score DESC, alias_id)::INTEGER
         AS proposal_rank,
       occurrences, alias_id, mapped_to, score
FROM scored JOIN label USING (kind, raw_text)
JOIN (SELECT alias_id, mapped_to FROM alias) USING (alias_id)
QUALIFY proposal_rank <= 3"""

SALES_AND_CASES_SQL = f"""
WITH lead AS (SELECT dealid, {parse_date_sql("salesdate")} AS sale, {clean_email_sql("email_address")} AS email,
                     {clean_phone_sql("home_phone")} AS home, {clean_phone_sql("secondary_phone")} AS other FROM deals),
     held AS (FROM (SELECT DISTINCT dealid, sale, unnest([email, home, other]) AS contact FROM lead)
              QUALIFY count(*) OVER (PARTITION BY contact) <= 25),
     owner AS (SELECT propertyid, {parse_date_sql("startdate")} AS started,
                      unnest([{clean_email_sql("email")}, {clean_phone_sql("phone1")}, {clean_phone_sql("phone2")}]) AS contact
               FROM property_cases),
     link AS (
       SELECT propertyid, dealid, CASE WHEN sale IS NOT NULL THEN 'linked'
                WHEN dealid IS NOT NULL THEN 'unsold_lead' ELSE 'no_lead' END AS link_state,
              started - sale AS gap_days
       FROM owner LEFT JOIN held USING (contact)
       QUALIFY row_number() OVER (PARTITION BY propertyid
                 ORDER BY sale IS NULL, abs(gap_days) NULLS LAST, dealid NULLS LAST) = 1)
FROM link
UNION ALL
SELECT NULL, dealid, 'no_case', NULL FROM lead ANTI JOIN link USING (dealid)
WHERE sale IS NOT NULL"""
