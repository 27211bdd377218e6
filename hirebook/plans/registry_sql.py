"""Reference SQL (DuckDB dialect) for stored queries, filters, paging and status updates.

Filters are written out as the predicates the jobs' default parameters switch on.
"""

from __future__ import annotations

from hirebook.sources.requests_sql import decoded_route
from hirebook.sources.tables import SCHEMAS

SPECS_CTE = """
WITH st AS (SELECT *, row_number() OVER () AS rn FROM api_specs),
sp AS (
  SELECT *, CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END AS parsed FROM st
), parsed_specs AS (
  SELECT api, type, CAST(row_number() OVER (PARTITION BY api, type ORDER BY rn) AS INTEGER) AS pos, parsed,
    CASE WHEN parsed THEN fields END AS f
  FROM sp
)
"""

PARSE_API_SPECS_SQL = SPECS_CTE + """
SELECT api, type, pos, parsed,
  CASE WHEN type = 'api' THEN json_extract_string(f, '$.key') END AS spec_key,
  CASE WHEN type = 'api' THEN json_extract_string(f, '$.condition') END AS spec_condition,
  CASE WHEN type = 'update' THEN json_extract_string(f, '$.table') END AS target_table,
  CASE WHEN type = 'update' THEN json_extract_string(f, '$.key') END AS target_column,
  CASE WHEN type = 'update' THEN json_extract_string(f, '$.id') END AS match_column
FROM parsed_specs
"""

# The 'stock' api's specs with brand, item_code and category supplied.
DYNAMIC_FILTER_SQL = """
SELECT item_id, item_code, brand, category, status, sub_code FROM stock_units
WHERE brand = 'Pelloq' AND item_code LIKE '%25%' AND category <> 'DAMAGED'
"""

# The 'stock' stored query, category filtered with its registered '<>', rows 101 to 150.
NAMED_QUERY_SQL = """
SELECT item_id, item_code, brand, category, status, sub_code FROM stock_units
WHERE category <> 'DAMAGED' ORDER BY item_id LIMIT 50 OFFSET 100
"""

JOINED_FILTER_SQL = """
SELECT l.delivery_item_id, l.order_id, l.item_id, l.customer_id, o.status AS order_status, s.brand,
  l.status AS line_status
FROM rental_lines l JOIN rental_orders o ON l.order_id = o.delivery_id
LEFT JOIN stock_units s ON l.item_id = s.item_id
WHERE o.status = 'INITIATED' AND l.rent_amount > 0
"""

PAGINATE_SQL = """
SELECT item_id, position FROM (
  SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS BIGINT) AS position FROM stock_units)
WHERE position > 100 AND position <= 150
"""

LATEST_ROW_SQL = """
SELECT item_id, item_code, sub_code, created_at FROM stock_units WHERE sub_code = 'diesel_gen_10kva'
ORDER BY created_at DESC NULLS FIRST, item_code DESC, item_id DESC LIMIT 1
"""

_TARGETS = ["stock_units", "rental_orders", "rental_lines"]
_KNOWN = " OR ".join(
    f"(target_table = '{t}' AND target_column IN ({', '.join(repr(f.name) for f in SCHEMAS[t].fields)})"
    f" AND match_column IN ({', '.join(repr(f.name) for f in SCHEMAS[t].fields)}))" for t in _TARGETS)
# Rows per id value of the match columns the stored update specs use.
_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS tt, '{m}' AS mc, {m} AS v, count(*) AS n FROM {t} GROUP BY {m}"
    for t, m in [("stock_units", "item_id"), ("rental_orders", "delivery_id"), ("rental_lines", "delivery_item_id")])

APPLY_STATUS_UPDATES_SQL = SPECS_CTE + f"""
, upd AS (
  SELECT api AS code, parsed, json_extract_string(f, '$.table') AS target_table,
    json_extract_string(f, '$.key') AS target_column, json_extract_string(f, '$.id') AS match_column
  FROM parsed_specs WHERE type = 'update' AND pos = 1
), req AS ({decoded_route('genericStatusUpdate')}),
ok AS (
  SELECT r.request_seq, u.target_table, u.target_column, u.match_column, r.idvalue AS id_value, r.status
  FROM req r JOIN upd u ON u.code = r.code
  WHERE r.decoded AND u.parsed AND ({_KNOWN})
), latest AS (
  SELECT target_table, target_column, match_column, id_value, arg_max(status, request_seq) AS new_value,
    max(request_seq) AS request_seq
  FROM ok GROUP BY ALL
), counts AS ({_COUNTS})
SELECT l.target_table, l.target_column, l.id_value, l.new_value, l.request_seq,
  CAST(coalesce(c.n, 0) AS BIGINT) AS rows_matched
FROM latest l LEFT JOIN counts c ON c.tt = l.target_table AND c.mc = l.match_column AND c.v = l.id_value
"""

REGISTRY_SQL = {
    "parse_api_specs": PARSE_API_SPECS_SQL,
    "dynamic_filter": DYNAMIC_FILTER_SQL,
    "named_query": NAMED_QUERY_SQL,
    "joined_filter": JOINED_FILTER_SQL,
    "paginate": PAGINATE_SQL,
    "latest_row": LATEST_ROW_SQL,
    "apply_status_updates": APPLY_STATUS_UPDATES_SQL,
}
