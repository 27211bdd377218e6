"""Reference SQL (DuckDB dialect) stating what the billing reports return.

Each constant reads the tables as views under their own names and uses the default
parameters of :mod:`hirebook.jobs`. Tests run them next to the Spark jobs.
"""

# Distinct lines priced at 2026-01-01 00:00 UTC, the jobs' default as-of time.
PRICED_LINES_CTE = """
WITH l AS (
  SELECT * FROM rental_lines
  QUALIFY row_number() OVER (PARTITION BY delivery_item_id ORDER BY delivery_item_id) = 1
), r AS (
  SELECT *, epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') AS asof_us,
    CASE WHEN returned_at IS NOT NULL THEN 'timestamp'
         WHEN returned_str IS NULL OR returned_str = '' THEN 'none'
         WHEN regexp_full_match(returned_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(returned_str, '%Y-%m-%d') IS NOT NULL THEN 'text'
         ELSE 'unparseable' END AS returned_source
  FROM l
), p AS (
  SELECT *, coalesce(epoch_us(placed_at), asof_us) AS placed_us,
    CASE returned_source WHEN 'timestamp' THEN epoch_us(returned_at)
         WHEN 'text' THEN epoch_us(strptime(returned_str, '%Y-%m-%d'))
         WHEN 'unparseable' THEN asof_us + 86400000000 END AS returned_us
  FROM r
), q AS (
  SELECT *,
    CASE WHEN returned_us IS NOT NULL THEN greatest(1,
      sign(returned_us - placed_us) * (abs(returned_us - placed_us) // 86400000000)) END AS days_total,
    CASE WHEN returned_us IS NULL THEN NULL
         WHEN asof_us > returned_us THEN greatest(1,
           sign(returned_us - placed_us) * (abs(returned_us - placed_us) // 86400000000))
         ELSE greatest(1, sign(asof_us - placed_us) * (abs(asof_us - placed_us) // 86400000000)) END
      AS days_so_far
  FROM p
), priced AS (
  SELECT delivery_item_id, order_id, item_id, customer_id, inventory_id, status, rent_amount,
    returned_source, placed_us, returned_us, asof_us,
    make_timestamp(placed_us) AS placed, make_timestamp(returned_us) AS returned,
    CAST(days_total AS BIGINT) AS days_total, CAST(days_so_far AS BIGINT) AS days_so_far,
    CAST(CASE WHEN returned_us IS NULL THEN generated_amount ELSE rent_amount * days_total END AS BIGINT)
      AS generated_amount,
    CAST(CASE WHEN returned_us IS NULL THEN current_amount ELSE rent_amount * days_so_far END AS BIGINT)
      AS current_amount
  FROM q
)
"""

ACCRUE_CHARGES_SQL = PRICED_LINES_CTE + """
SELECT delivery_item_id, order_id, customer_id, placed, returned, days_total, days_so_far,
       generated_amount, current_amount FROM priced
"""

RESOLVE_RENTAL_DATES_SQL = PRICED_LINES_CTE + """
SELECT delivery_item_id, placed, returned, returned_source FROM priced
"""

CONTRACT_AMOUNT_SQL = PRICED_LINES_CTE + """
SELECT delivery_item_id, days_total, generated_amount FROM priced
"""

ACCRUED_AMOUNT_SQL = PRICED_LINES_CTE + """
SELECT delivery_item_id, days_so_far, current_amount FROM priced
"""

ORDER_TOTALS_SQL = PRICED_LINES_CTE + """
SELECT o.delivery_id, o.customer_id, o.advance_amount,
       CAST(count(p.delivery_item_id) AS BIGINT) AS line_count,
       CAST(coalesce(sum(p.generated_amount), 0) AS BIGINT) AS generated_total,
       CAST(coalesce(sum(p.current_amount), 0) AS BIGINT) AS current_total
FROM rental_orders o LEFT JOIN priced p ON p.order_id = o.delivery_id
GROUP BY o.delivery_id, o.customer_id, o.advance_amount
"""

ORDER_COMPLETION_SQL = PRICED_LINES_CTE + """
SELECT o.delivery_id,
       count(p.delivery_item_id) > 0 AND count(p.delivery_item_id) =
         count(*) FILTER (WHERE p.status IS NOT DISTINCT FROM 'COMPLETED') AS all_completed,
       CAST(count(p.delivery_item_id) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE p.status IS NOT DISTINCT FROM 'COMPLETED') AS BIGINT) AS completed_count
FROM rental_orders o LEFT JOIN priced p ON p.order_id = o.delivery_id
GROUP BY o.delivery_id
"""

CUSTOMER_ACCRUALS_SQL = PRICED_LINES_CTE + """
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(generated_amount) AS BIGINT) AS generated_total,
       CAST(sum(current_amount) AS BIGINT) AS current_total,
       CAST(count(*) FILTER (WHERE returned_us IS NULL) AS BIGINT) AS unpriced_lines
FROM priced GROUP BY customer_id
"""

MONTHLY_REVENUE_BY_SITE_SQL = PRICED_LINES_CTE + """
SELECT inventory_id, strftime(make_timestamp(placed_us), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(generated_amount) AS BIGINT) AS generated_total,
       CAST(sum(current_amount) AS BIGINT) AS current_total
FROM priced GROUP BY ALL
"""

OVERDUE_RENTALS_SQL = PRICED_LINES_CTE + """
SELECT delivery_item_id, order_id, customer_id, item_id, returned,
       CAST(sign(asof_us - returned_us) * (abs(asof_us - returned_us) // 86400000000) AS BIGINT) AS days_overdue,
       current_amount
FROM priced
WHERE returned_us < asof_us AND status IS DISTINCT FROM 'COMPLETED'
"""

TOP_CUSTOMERS_BY_ACCRUAL_SQL = PRICED_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY current_total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, current_total
FROM (SELECT customer_id, CAST(sum(current_amount) AS BIGINT) AS current_total FROM priced GROUP BY customer_id)
ORDER BY current_total DESC, customer_id LIMIT 10
"""

OPEN_ORDERS_SNAPSHOT_SQL = PRICED_LINES_CTE + """
SELECT o.delivery_id, o.customer_id, o.status, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE p.status IS DISTINCT FROM 'COMPLETED') AS BIGINT) AS open_lines,
       CAST(sum(p.current_amount) AS BIGINT) AS current_total
FROM rental_orders o JOIN priced p ON p.order_id = o.delivery_id
GROUP BY o.delivery_id, o.customer_id, o.status
HAVING count(*) FILTER (WHERE p.status IS DISTINCT FROM 'COMPLETED') > 0
"""

# Brute force: every line re-priced at 00:00 UTC after each day of June 2025.
DAILY_ACCRUAL_SERIES_SQL = """
WITH l AS (
  SELECT * FROM rental_lines
  QUALIFY row_number() OVER (PARTITION BY delivery_item_id ORDER BY delivery_item_id) = 1
), days AS (
  SELECT CAST(d AS DATE) AS day, epoch_us(CAST(d AS DATE) + INTERVAL 1 DAY) AS asof_us
  FROM generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT l.*, days.day, days.asof_us,
    CASE WHEN returned_at IS NOT NULL THEN 'timestamp'
         WHEN returned_str IS NULL OR returned_str = '' THEN 'none'
         WHEN regexp_full_match(returned_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(returned_str, '%Y-%m-%d') IS NOT NULL THEN 'text'
         ELSE 'unparseable' END AS src
  FROM l, days
), p AS (
  SELECT *, coalesce(epoch_us(placed_at), asof_us) AS placed_us,
    CASE src WHEN 'timestamp' THEN epoch_us(returned_at)
         WHEN 'text' THEN epoch_us(strptime(returned_str, '%Y-%m-%d'))
         WHEN 'unparseable' THEN asof_us + 86400000000 END AS returned_us
  FROM r
), q AS (
  SELECT *,
    greatest(1, sign(returned_us - placed_us) * (abs(returned_us - placed_us) // 86400000000)) AS dt,
    greatest(1, sign(asof_us - placed_us) * (abs(asof_us - placed_us) // 86400000000)) AS ds
  FROM p
)
SELECT day,
  CAST(sum(CASE WHEN returned_us IS NULL THEN current_amount
                WHEN asof_us > returned_us THEN rent_amount * dt ELSE rent_amount * ds END) AS BIGINT)
    AS current_total,
  CAST(sum(CASE WHEN returned_us IS NULL THEN generated_amount ELSE rent_amount * dt END) AS BIGINT)
    AS generated_total
FROM q GROUP BY day
"""

BILLING_SQL = {
    "accrue_charges": ACCRUE_CHARGES_SQL,
    "resolve_rental_dates": RESOLVE_RENTAL_DATES_SQL,
    "contract_amount": CONTRACT_AMOUNT_SQL,
    "accrued_amount": ACCRUED_AMOUNT_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "order_completion": ORDER_COMPLETION_SQL,
    "customer_accruals": CUSTOMER_ACCRUALS_SQL,
    "monthly_revenue_by_site": MONTHLY_REVENUE_BY_SITE_SQL,
    "overdue_rentals": OVERDUE_RENTALS_SQL,
    "top_customers_by_accrual": TOP_CUSTOMERS_BY_ACCRUAL_SQL,
    "open_orders_snapshot": OPEN_ORDERS_SNAPSHOT_SQL,
    "daily_accrual_series": DAILY_ACCRUAL_SERIES_SQL,
}
