"""Reference DuckDB SQL that computes the case reports directly from the dumps."""

from leadmill.functions.sql_spec import strip_whitespace_sql, title, parse_date_sql

_STAGES = (
    "Check Requested",
    "Closed",
    "Doc Date",
    "Estoppel",
    "Execution",
    "Inventory",
    "Inventory - Active",
    "Inventory - New",
    "Inventory - Ready to Relist",
    "Inventory - Scheduled",
    "Inventory - Unsold",
    "Purchase Agreement",
    "Sale Date",
    "Transferred",
    "Welcome",
    "Hold",
)
_TRANSFER_STAGES = (*_STAGES[:13], "Transfer Days", *_STAGES[13:])

_CASE_ATTRIBUTES_SQL = f"""
SELECT propertyid, status, coalesce(status = '10', false) AS sold,
       CASE WHEN mt_tr = 'TRANSFER' THEN 'Transfer' ELSE 'Mortgage' END AS property_type,
       {title(strip_whitespace_sql("resortfamily"))} AS resort_family, {parse_date_sql("startdate")} AS start_date
FROM property_cases"""


def _build_events_sql(stages: tuple[str, ...], as_of: str, transfers: bool) -> str:
    return f"""
    WITH live AS (
      SELECT * FROM property_cases
      WHERE NOT coalesce(regexp_full_match(status, '0|1[d-il-n]'), false)
        AND (NOT {transfers} OR mt_tr = 'TRANSFER')),
    recorded AS (SELECT * FROM live WHERE length(statusarray) IS DISTINCT FROM 1),
    segment AS (
      SELECT propertyid, string_split(unnest(parts), ',') AS fields,
             generate_subscripts(parts, 1) AS place
      FROM (SELECT propertyid, string_split(statusarray, '|') AS parts FROM recorded)),
    entry(propertyid, tie, place, label, logged_on) AS (
      SELECT propertyid, CASE WHEN log_name = 'admin' THEN 0 ELSE 3 END, entry_id, dispo, log_date
      FROM case_log SEMI JOIN live USING (propertyid)
      UNION ALL SELECT propertyid, 1, 1, 'Sale Date', startdate FROM recorded
      UNION ALL SELECT propertyid, 1, 2, 'Doc Date', doc_date FROM recorded
      UNION ALL SELECT propertyid, 1, 3, 'Today', '{as_of}' FROM recorded
      UNION ALL SELECT propertyid, 2, place, fields[1], fields[2] FROM segment WHERE place > 1),
    staged AS (
      SELECT *, {parse_date_sql("logged_on")} AS event_date,
             CASE WHEN {transfers} AND label = '1b' THEN 'Transfer Days'
                  ELSE coalesce((SELECT arg_min(mapped_to, alias_id) FROM label_aliases
                                 WHERE kind = 'stage' AND raw_text = label), label) END AS stage
      FROM entry)
    SELECT propertyid, row_number() OVER history AS seq, stage, event_date,
           coalesce(event_date - lag(event_date) OVER history, 0) AS gap_days
    FROM staged WHERE event_date IS NOT NULL AND stage IN {(*stages, "Today")}
    WINDOW history AS (PARTITION BY propertyid ORDER BY event_date, tie, place)"""


def _build_report_sql(events_sql: str, stages: tuple[str, ...]) -> str:
    columns = ["_".join(stage.lower().replace("-", "").split()) for stage in stages]
    stage_sums_sql = ", ".join(
        f"(sum(gap_days) FILTER (stage = '{stage}'))::BIGINT AS {column}"
        for stage, column in zip((*stages, "Today"), (*columns, "idle"))
    )
    total_sql = " + ".join(
        f"coalesce({column}, 0)" for column in (*columns, "since_update")
    )
    return f"""
    SELECT propertyid, {", ".join(columns)}, status, sold, property_type,
           CASE WHEN sold THEN 0 ELSE idle END AS since_update, resort_family,
           {total_sql} AS total_days, start_date
    FROM (SELECT propertyid, {stage_sums_sql} FROM ({events_sql}) GROUP BY propertyid)
    JOIN ({_CASE_ATTRIBUTES_SQL}) USING (propertyid)"""


CASE_EVENTS_SQL = _build_events_sql(_STAGES, "20180822", transfers=False)

STAGE_DAYS_SQL = _build_report_sql(CASE_EVENTS_SQL, _STAGES)

TRANSFER_STAGE_DAYS_SQL = f"""
SELECT * EXCLUDE (property_type)
FROM ({_build_report_sql(_build_events_sql(_TRANSFER_STAGES, "20181003", transfers=True), _TRANSFER_STAGES)})"""

STAGE_DURATION_SUMMARY_SQL = f"""
SELECT resort_family, property_type, stage, count(*) AS case_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT propertyid, stage, sum(gap_days)::BIGINT AS days FROM ({CASE_EVENTS_SQL})
      WHERE stage <> 'Today' GROUP BY ALL)
JOIN ({_CASE_ATTRIBUTES_SQL}) USING (propertyid) GROUP BY 1, 2, 3"""

STAGE_VISITS_SQL = f"""
SELECT propertyid, seq, stage, event_date FROM ({CASE_EVENTS_SQL}) WHERE stage <> 'Today'
QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY propertyid ORDER BY seq)"""

STAGE_TRANSITIONS_SQL = f"""
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT propertyid) AS case_count,
       avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS move_share
FROM (SELECT propertyid, stage AS from_stage, lead(stage) OVER history AS to_stage,
             lead(event_date) OVER history - event_date AS days
      FROM ({STAGE_VISITS_SQL}) WINDOW history AS (PARTITION BY propertyid ORDER BY seq))
WHERE to_stage IS NOT NULL GROUP BY 1, 2"""

CASE_BACKLOG_SQL = f"""
WITH event AS (SELECT * FROM ({CASE_EVENTS_SQL}) WHERE stage <> 'Today'
               QUALIFY seq = max(seq) OVER (PARTITION BY propertyid, event_date)),
case_day AS (
  SELECT propertyid,
         unnest(generate_series(min(event_date), DATE '2018-08-22', INTERVAL 1 DAY))::DATE
           AS backlog_date
  FROM event GROUP BY propertyid)
SELECT backlog_date, stage, count(*) AS open_cases,
       count(*) FILTER (backlog_date - event_date > 30) AS stale_cases
FROM case_day d ASOF JOIN event e ON d.propertyid = e.propertyid AND backlog_date >= event_date
WHERE stage <> 'Closed' GROUP BY ALL"""

_CLOSINGS_SQL = f"""
SELECT propertyid, property_type, start_date,
       min(event_date) FILTER (stage = 'Closed') - start_date AS days
FROM ({CASE_EVENTS_SQL}) JOIN ({_CASE_ATTRIBUTES_SQL}) USING (propertyid)
WHERE start_date IS NOT NULL GROUP BY 1, 2, 3"""

CASE_DURATIONS_SQL = f"""
SELECT propertyid, coalesce(days >= 0 AND start_date < '2017-07-01', false) AS is_train,
       CASE WHEN days >= 0 THEN days END AS actual_days
FROM ({_CLOSINGS_SQL})"""

CLOSING_CURVE_SQL = f"""
WITH watch AS (SELECT *, DATE '2018-08-22' - start_date AS watched FROM ({_CLOSINGS_SQL})),
closing AS (
  SELECT property_type, days,
         (SELECT count(*) FROM watch o WHERE o.property_type = w.property_type
          AND o.watched >= w.days AND coalesce(o.days >= w.days, true)) AS open_before,
         count(*) AS closed
  FROM watch w WHERE days BETWEEN 0 AND watched GROUP BY 1, 2)
SELECT *, 1 - product(1 - closed / open_before) OVER (PARTITION BY property_type ORDER BY days)
            AS closed_share
FROM closing"""
