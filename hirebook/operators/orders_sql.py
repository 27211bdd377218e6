"""Reference SQL (DuckDB dialect) for order reports."""

APPROX_DISTINCT_RENTERS_SQL = """
SELECT inventory_id, strftime(placed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS DOUBLE) AS renters
FROM rental_orders GROUP BY ALL
"""

ORDER_REPORTS_SQL = {"approx_distinct_renters": APPROX_DISTINCT_RENTERS_SQL}
