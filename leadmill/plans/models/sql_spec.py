"""Reference DuckDB SQL for the input rows, training splits and labels of the three classifiers."""

from leadmill.functions.sql_spec import parse_date_sql
from leadmill.plans.calls.sql_spec import CURRENT_CALLS_SQL

LABELLED_LEADS_SQL = f"""
SELECT dealid, coalesce({parse_date_sql("datecr")} < DATE '2018-10-01', false) AS is_train,
       ({parse_date_sql("salesdate")} IS NOT NULL)::INT AS was_sold
FROM deals"""

LABELLED_SENDS_SQL = """
SELECT send_id, date_sent < DATE '2018-12-01' AS is_train, is_read::INT AS was_read
FROM (FROM email_sends QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY loaded_at DESC) = 1)
WHERE date_sent IS NOT NULL AND is_read IN ('0', '1')"""

LABELLED_NOTES_SQL = f"""
SELECT dispid, contact_type IS NOT NULL AND (call_date < DATE '2018-12-01') IS true AS is_train,
       contact_type
FROM ({CURRENT_CALLS_SQL}) WHERE description <> ''"""
