"""Reference implementation of the positional attribution models in DuckDB SQL over the dumps."""

from leadmill.plans.graph.sql_spec import CAMPAIGNS_SQL, CONTACTS_SQL, TOUCHES_SQL


def build_attributions_sql(touches_sql: str) -> str:
    """Build a query that applies all four models to the touches selected by `touches_sql`."""
    return f"""
    SELECT model, dealid, campaign_id, sent_at AS touch_time, touch_seq,
           touches - touch_seq + 1 AS time_seq,
           CASE WHEN model = 'linearTouch' THEN 1 / touches
                WHEN model = 'expDecay' AND touches > 1 THEN exp(-0.7 * time_seq)
                ELSE 1 END AS weight,
           touches
    FROM (SELECT *, unnest(['lastTouch', 'firstTouch', 'linearTouch', 'expDecay']) AS model
          FROM (SELECT *, count(*) OVER (PARTITION BY dealid) AS touches,
                       row_number() OVER (PARTITION BY dealid ORDER BY sent_at, campaign_id)
                         AS touch_seq
                FROM ({touches_sql}) WHERE sent_at IS NOT NULL))
    WHERE (model <> 'lastTouch' OR time_seq = 1) AND (model <> 'firstTouch' OR touch_seq = 1)"""


ATTRIBUTIONS_SQL = build_attributions_sql(TOUCHES_SQL)
LAST_TOUCH_SQL = f"SELECT * FROM ({ATTRIBUTIONS_SQL}) WHERE model = 'lastTouch'"
FIRST_TOUCH_SQL = f"SELECT * FROM ({ATTRIBUTIONS_SQL}) WHERE model = 'firstTouch'"
LINEAR_CREDIT_SQL = f"SELECT * FROM ({ATTRIBUTIONS_SQL}) WHERE model = 'linearTouch'"
DECAYING_CREDIT_SQL = f"SELECT * FROM ({ATTRIBUTIONS_SQL}) WHERE model = 'expDecay'"

JOURNEY_TOUCHES_SQL = f"""
SELECT dealid, campaign_id, sent_at, salesdate IS NOT NULL AS sold
FROM ({TOUCHES_SQL}) JOIN ({CONTACTS_SQL}) USING (dealid)
WHERE sent_at IS NOT NULL AND (salesdate IS NULL OR sent_at::DATE <= salesdate)"""

REVENUE_CREDIT_SQL = f"""
SELECT model, campaign_id, channel, sum(share) AS credited_sales,
       sum(share * revenue) AS credited_revenue
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY dealid, model) AS share
      FROM ({build_attributions_sql(f"SELECT * FROM ({JOURNEY_TOUCHES_SQL}) WHERE sold")}))
JOIN ({CONTACTS_SQL}) USING (dealid) JOIN ({CAMPAIGNS_SQL}) USING (campaign_id) GROUP BY ALL"""
