"""Reference SQL (DuckDB dialect) for stock, catalogue and dictionary reports."""

from __future__ import annotations

from hirebook.operators.billing_sql import PRICED_LINES_CTE

FLEET_STATUS_SUMMARY_SQL = """
SELECT inventory_id, item_main_type, category, status, CAST(count(*) AS BIGINT) AS units,
  CAST(count(item_seq) AS BIGINT) AS with_sequence
FROM stock_units GROUP BY ALL
"""

DUPLICATE_ITEM_CODES_SQL = """
SELECT item_code, CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT sub_code) AS BIGINT) AS sub_codes,
  min(created_at) AS first_created, max(created_at) AS last_created
FROM stock_units GROUP BY item_code HAVING count(*) >= 2
"""

FORMAT_ITEM_CODES_SQL = """
SELECT item_id, item_code, expected_code,
  CASE WHEN expected_code IS NOT NULL THEN expected_code = item_code END AS matches
FROM (
  SELECT *, CASE WHEN seq IS NOT NULL THEN substr(upper(brand), 1, 2) || substr(upper(item_main_type), 1, 2)
      || printf('%04d', year(created_at AT TIME ZONE 'UTC')) || printf('%04d', seq) END AS expected_code
  FROM (SELECT *, coalesce(item_seq, CASE WHEN length(item_code) >= 4
                     AND regexp_full_match(right(item_code, 4), '[0-9]{4}') THEN CAST(right(item_code, 4) AS BIGINT) END)
                  AS seq FROM stock_units))
"""

STOCK_RECONCILIATION_SQL = PRICED_LINES_CTE + """
, open_counts AS (
  SELECT item_id, CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'COMPLETED'
                        AND (returned_us IS NULL OR returned_us > asof_us)) AS BIGINT) AS open_lines
  FROM priced WHERE item_id IS NOT NULL AND item_id <> '' GROUP BY item_id
), units AS (
  SELECT item_id, category IS NOT DISTINCT FROM 'RENTED' AND status IS DISTINCT FROM 'AVAILABLE' AS marked_rented
  FROM stock_units
)
SELECT coalesce(u.item_id, o.item_id) AS item_id, u.item_id IS NOT NULL AS known,
  coalesce(o.open_lines, 0) AS open_lines, u.marked_rented,
  u.marked_rented = (coalesce(o.open_lines, 0) > 0) AS consistent
FROM units u FULL OUTER JOIN open_counts o ON o.item_id = u.item_id
"""

# Brute force over the window 2025-01-01 to 2026-07-01: union of each unit's clipped spans.
ITEM_UTILIZATION_SQL = PRICED_LINES_CTE + """
, bounds AS (SELECT epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') AS ws, epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') AS we)
, spans AS (
  SELECT p.item_id, p.delivery_item_id, greatest(p.placed_us, b.ws) AS s, least(coalesce(p.returned_us, b.we), b.we) AS e
  FROM priced p, bounds b WHERE p.item_id IS NOT NULL AND p.item_id <> ''
), marked AS (
  SELECT *, max(e) OVER (PARTITION BY item_id ORDER BY s, e, delivery_item_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM spans
), per AS (
  SELECT item_id, count(*) AS lines, sum(greatest(0, e - greatest(s, coalesce(prior_end, s)))) AS us
  FROM marked GROUP BY item_id
)
SELECT s.item_id, CAST(coalesce(per.lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(per.us, 0) AS DOUBLE) / 1000000.0 AS rented_seconds,
  CAST(coalesce(per.us, 0) AS DOUBLE) / 1000000.0 / ((b.we - b.ws) / 1000000.0) AS utilization
FROM stock_units s LEFT JOIN per USING (item_id), bounds b
"""

# Brute force: every pair of lines on the same unit.
DOUBLE_BOOKED_ITEMS_SQL = PRICED_LINES_CTE + """
, spans AS (
  SELECT delivery_item_id, order_id, item_id, placed_us AS s, returned_us AS e FROM priced
  WHERE item_id IS NOT NULL AND item_id <> '' AND (returned_us IS NULL OR returned_us > placed_us)
)
SELECT a.delivery_item_id AS line_a, b.delivery_item_id AS line_b, a.item_id,
  make_timestamp(greatest(a.s, b.s)) AS overlap_start,
  make_timestamp(CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END) AS overlap_end
FROM spans a JOIN spans b ON a.item_id = b.item_id AND a.delivery_item_id < b.delivery_item_id
WHERE a.order_id <> b.order_id AND (a.e IS NULL OR a.e > b.s) AND (b.e IS NULL OR b.e > a.s)
"""

IDLE_TIME_BETWEEN_RENTALS_SQL = PRICED_LINES_CTE + """
SELECT item_id, delivery_item_id, next_delivery_item_id, next_placed - returned_us AS idle_us FROM (
  SELECT item_id, delivery_item_id, returned_us,
    lead(delivery_item_id) OVER w AS next_delivery_item_id, lead(placed_us) OVER w AS next_placed
  FROM priced WHERE item_id IS NOT NULL AND item_id <> ''
  WINDOW w AS (PARTITION BY item_id ORDER BY placed_us, delivery_item_id))
WHERE next_delivery_item_id IS NOT NULL
"""

REVENUE_BY_BRAND_SQL = PRICED_LINES_CTE + """
SELECT s.brand, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT p.item_id) AS BIGINT) AS units,
  CAST(sum(p.generated_amount) AS BIGINT) AS generated_total, CAST(sum(p.current_amount) AS BIGINT) AS current_total
FROM priced p LEFT JOIN stock_units s ON s.item_id = p.item_id GROUP BY s.brand
"""

PRODUCT_LISTING_SQL = """
SELECT id AS pid, name, category, units, tax, amount AS product_price, status, discount,
  'https://rentals.example/products/' || id AS pdetail
FROM catalog_products WHERE units > 0 AND vendor_id IN (SELECT id FROM merchants)
"""

ATTRIBUTES_BY_TYPE_SQL = """
SELECT DISTINCT attributes_id, type, name, status, created_at FROM attribute_dict WHERE type = 'brand'
"""

ATTRIBUTE_NAME_VARIANTS_SQL = """
SELECT type, norm, CAST(count(*) AS BIGINT) AS entries, list_sort(list_distinct(list(name))) AS variants
FROM (SELECT *, lower(regexp_replace(name, '^[\\s\\x0B]+|[\\s\\x0B]+$', '', 'g')) AS norm FROM attribute_dict)
GROUP BY type, norm HAVING count(*) >= 2
"""

STOCK_SQL = {
    "fleet_status_summary": FLEET_STATUS_SUMMARY_SQL,
    "duplicate_item_codes": DUPLICATE_ITEM_CODES_SQL,
    "format_item_codes": FORMAT_ITEM_CODES_SQL,
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "item_utilization": ITEM_UTILIZATION_SQL,
    "double_booked_items": DOUBLE_BOOKED_ITEMS_SQL,
    "idle_time_between_rentals": IDLE_TIME_BETWEEN_RENTALS_SQL,
    "revenue_by_brand": REVENUE_BY_BRAND_SQL,
    "product_listing": PRODUCT_LISTING_SQL,
    "attributes_by_type": ATTRIBUTES_BY_TYPE_SQL,
    "attribute_name_variants": ATTRIBUTE_NAME_VARIANTS_SQL,
}
