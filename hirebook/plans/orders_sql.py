"""Reference SQL (DuckDB dialect) for placing orders from the request log."""

from __future__ import annotations

from hirebook.sources.requests import ORDER_LINE_FIELDS
from hirebook.sources.requests_sql import decoded_route, field_value, stable_id_sql

_LINE_FIELDS = ",\n    ".join(f"{field_value(k, 'e', '$.' + n)} AS {n}" for n, k in ORDER_LINE_FIELDS)

# Decoded addOrder requests with their verdict, and their lines priced at arrival.
ORDER_REQUESTS_CTE = f"""
WITH d AS ({decoded_route('addOrder')}),
r AS (
  SELECT *, decoded AND status IN ('NOT_INITIATED', 'INITIATED', 'DECLINED') AS accepted,
    CAST(coalesce(json_extract(items_json, '$[*]'), []) AS JSON[]) AS item_list
  FROM d
), e AS (
  SELECT request_seq, received_at, customer_id, inventory_id,
    unnest(range(len(item_list))) AS line_pos, unnest(item_list) AS e
  FROM r WHERE accepted
), lf AS (
  SELECT request_seq, received_at, customer_id, inventory_id, line_pos, epoch_us(received_at) AS asof_us,
    {_LINE_FIELDS}
  FROM e
), ls AS (
  SELECT *,
    CASE WHEN returned_at IS NOT NULL THEN 'timestamp'
         WHEN returned_str = '' THEN 'none'
         WHEN regexp_full_match(returned_str, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(returned_str, '%Y-%m-%d') IS NOT NULL THEN 'text'
         ELSE 'unparseable' END AS src
  FROM lf
), lp AS (
  SELECT *, coalesce(epoch_us(placed_at), asof_us) AS placed_us,
    CASE src WHEN 'timestamp' THEN epoch_us(returned_at)
             WHEN 'text' THEN epoch_us(strptime(returned_str, '%Y-%m-%d'))
             WHEN 'unparseable' THEN asof_us + 86400000000 END AS returned_us
  FROM ls
), lq AS (
  SELECT *,
    greatest(1, sign(returned_us - placed_us) * (abs(returned_us - placed_us) // 86400000000)) AS dt,
    CASE WHEN asof_us > returned_us
         THEN greatest(1, sign(returned_us - placed_us) * (abs(returned_us - placed_us) // 86400000000))
         ELSE greatest(1, sign(asof_us - placed_us) * (abs(asof_us - placed_us) // 86400000000)) END AS ds
  FROM lp
), lines AS (
  SELECT request_seq, line_pos, customer_id, inventory_id, item_newid, rent_amount, returned_str, status,
    make_timestamp(placed_us) AS placed_ts, make_timestamp(returned_us) AS returned_ts,
    CAST(CASE WHEN returned_us IS NULL THEN generated_amount ELSE rent_amount * dt END AS BIGINT) AS gen,
    CAST(CASE WHEN returned_us IS NULL THEN current_amount ELSE rent_amount * ds END AS BIGINT) AS cur
  FROM lq
), totals AS (
  SELECT request_seq, CAST(count(*) AS BIGINT) AS n, CAST(sum(gen) AS BIGINT) AS g, CAST(sum(cur) AS BIGINT) AS c
  FROM lines GROUP BY request_seq
)
"""

VALIDATE_ORDERS_SQL = ORDER_REQUESTS_CTE + """
SELECT request_seq, decoded, accepted AS valid,
  CASE WHEN NOT decoded THEN [{'field': 'body', 'message': 'invalid request'}]
       WHEN NOT accepted THEN [{'field': 'Status', 'message': 'Enter valid status'}]
       ELSE [] END AS errors
FROM r
"""

ADD_ORDERS_SQL = ORDER_REQUESTS_CTE + f"""
SELECT r.request_seq, r.accepted,
  CASE WHEN NOT r.decoded THEN 'decode' WHEN NOT r.accepted THEN 'status' END AS reason,
  CASE WHEN r.accepted THEN {stable_id_sql('order', 'r.request_seq')} END AS delivery_id,
  CASE WHEN r.accepted THEN r.customer_id END AS customer_id,
  CASE WHEN r.accepted THEN r.status END AS status,
  CASE WHEN r.accepted THEN coalesce(t.n, 0) END AS line_count,
  CASE WHEN r.accepted THEN coalesce(t.g, 0) END AS generated_total,
  CASE WHEN r.accepted THEN coalesce(t.c, 0) END AS current_total,
  CASE WHEN r.accepted THEN r.received_at END AS placed_at
FROM r LEFT JOIN totals t USING (request_seq)
"""

APPEND_ORDER_HEADERS_SQL = ORDER_REQUESTS_CTE + f"""
SELECT r.request_seq, {stable_id_sql('order', 'r.request_seq')} AS delivery_id, r.customer_id, r.inventory_id,
  r.status, r.advance_amount, coalesce(t.g, 0) AS generated_amount, coalesce(t.c, 0) AS current_amount,
  r.received_at AS placed_at, CAST(NULL AS TIMESTAMPTZ) AS expiry_at, CAST(NULL AS TIMESTAMPTZ) AS declined_at
FROM r LEFT JOIN totals t USING (request_seq) WHERE r.accepted
"""

APPEND_ORDER_LINES_SQL = ORDER_REQUESTS_CTE + f"""
SELECT request_seq, CAST(line_pos AS INTEGER) AS line_pos,
  {stable_id_sql('line', 'request_seq', 'line_pos')} AS delivery_item_id,
  {stable_id_sql('order', 'request_seq')} AS order_id, item_newid AS item_id, customer_id, inventory_id,
  rent_amount, gen AS generated_amount, cur AS current_amount, placed_ts AS placed_at, returned_ts AS returned_at,
  returned_str, status
FROM lines
"""

MARK_ITEMS_RENTED_SQL = ORDER_REQUESTS_CTE + """
SELECT s.item_id, s.item_code, CASE WHEN h.item_newid IS NOT NULL THEN 'RENTED' ELSE s.category END AS category,
  s.status, h.item_newid IS NOT NULL AS changed
FROM stock_units s LEFT JOIN (SELECT DISTINCT item_newid FROM lines) h ON h.item_newid = s.item_id
"""

ORDERS_SQL = {
    "validate_orders": VALIDATE_ORDERS_SQL,
    "add_orders": ADD_ORDERS_SQL,
    "append_order_headers": APPEND_ORDER_HEADERS_SQL,
    "append_order_lines": APPEND_ORDER_LINES_SQL,
    "mark_items_rented": MARK_ITEMS_RENTED_SQL,
}
