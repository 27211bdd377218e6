"""Reference SQL (DuckDB dialect) for closing orders and the line and unit operators."""

from __future__ import annotations

from hirebook.sources.requests_sql import decoded_route

CLOSE_REQUESTS_CTE = f"""
WITH c AS (SELECT request_seq, decoded, order_id, status AS action FROM ({decoded_route('updateOrder')}))
"""

CLOSE_ORDERS_SQL = CLOSE_REQUESTS_CTE + """
, summary AS (
  SELECT order_id, count(*) AS n, count(*) FILTER (WHERE status IS NOT DISTINCT FROM 'COMPLETED') AS done
  FROM (SELECT DISTINCT order_id, delivery_item_id, status FROM rental_lines) GROUP BY order_id
), judged AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM c c2 WHERE c2.decoded AND c2.action = 'DELETE' AND c2.order_id = c.order_id
            AND c2.request_seq < c.request_seq) AS gone,
    s.n, s.done
  FROM c LEFT JOIN summary s USING (order_id)
), outcome AS (
  SELECT *, CASE WHEN gone THEN 0 ELSE coalesce(n, 0) END AS seen,
    CASE WHEN NOT decoded THEN 'decode'
         WHEN action NOT IN ('DELETE', 'COMPLETED') THEN 'invalid_action'
         WHEN action = 'COMPLETED' AND NOT (NOT gone AND coalesce(n, 0) > 0 AND done = n) THEN 'not_completed'
         ELSE 'ok' END AS outcome
  FROM judged
)
SELECT request_seq, order_id, action, outcome,
  CAST(CASE WHEN outcome = 'ok' THEN seen ELSE 0 END AS BIGINT) AS lines_released
FROM outcome
"""

ORDER_LINES_SQL = CLOSE_REQUESTS_CTE + """
SELECT DISTINCT order_id, delivery_item_id, customer_id, inventory_id, rent_amount, generated_amount,
  current_amount, before_images, after_images, condition_out, condition_in, placed_at, returned_at,
  returned_str, declined_at, status, item_id
FROM rental_lines WHERE order_id IN (SELECT order_id FROM c WHERE decoded)
"""

DELETE_ORDER_LINES_SQL = CLOSE_REQUESTS_CTE + """
SELECT delivery_item_id, order_id, item_id, status FROM rental_lines
WHERE order_id IS NULL OR order_id NOT IN (
  SELECT order_id FROM c WHERE decoded AND action = 'DELETE' AND order_id IS NOT NULL)
"""

RELEASE_ITEMS_SQL = CLOSE_REQUESTS_CTE + """
, hit AS (
  SELECT DISTINCT item_id FROM rental_lines
  WHERE order_id IN (SELECT order_id FROM c WHERE decoded AND action IN ('DELETE', 'COMPLETED'))
)
SELECT s.item_id, s.category, CASE WHEN h.item_id IS NOT NULL THEN 'AVAILABLE' ELSE s.status END AS status,
  h.item_id IS NOT NULL AS changed
FROM stock_units s LEFT JOIN hit h ON h.item_id = s.item_id
"""

CLOSING_SQL = {
    "close_orders": CLOSE_ORDERS_SQL,
    "order_lines": ORDER_LINES_SQL,
    "delete_order_lines": DELETE_ORDER_LINES_SQL,
    "release_items": RELEASE_ITEMS_SQL,
}
