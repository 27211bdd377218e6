"""Reference SQL (DuckDB dialect) for receiving stock and the attribute dictionary."""

from __future__ import annotations

from hirebook.sources.requests_sql import decoded_route, stable_id_sql

# Decoded addProduct requests with their rule failures, in rule order.
PRODUCT_REQUESTS_CTE = f"""
WITH d AS ({decoded_route('addProduct')}),
r AS (
  SELECT *,
    CASE WHEN NOT decoded THEN [{{'field': 'body', 'message': 'invalid request'}}]
    ELSE list_filter([
      CASE WHEN name = '' THEN {{'field': 'name', 'message': 'Name is required'}} END,
      CASE WHEN category = '' THEN {{'field': 'category', 'message': 'Category is required'}} END,
      CASE WHEN units <= 0 THEN {{'field': 'unit', 'message': 'Unit must be greater than zero'}} END,
      CASE WHEN category NOT IN ('NOT_INITIATED', 'RENTED', 'DAMAGED', 'AVAILABLE', 'WORN_OUT')
           THEN {{'field': 'CATEGORY', 'message': 'Give valid Category'}} END,
      CASE WHEN description = '' THEN {{'field': 'description', 'message': 'Description is required'}} END
    ], lambda x: x IS NOT NULL) END AS errors
  FROM d
), acc AS (SELECT * FROM r WHERE decoded AND len(errors) = 0)
"""

# The numbering seed of every stored sub code: its newest unit's sequence.
SEEDS_CTE = """
, newest AS (
  SELECT sub_code, item_code AS newest_code,
    coalesce(item_seq, CASE WHEN length(item_code) >= 4 AND regexp_full_match(right(item_code, 4), '[0-9]{4}')
                            THEN CAST(right(item_code, 4) AS BIGINT) END, 0) AS seed
  FROM stock_units
  QUALIFY row_number() OVER (PARTITION BY sub_code ORDER BY created_at DESC, item_code DESC, item_id DESC) = 1
), numbered AS (
  SELECT acc.*, coalesce(n.seed, 0) + coalesce(sum(units) OVER (
      PARTITION BY new_sub_code ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS base
  FROM acc LEFT JOIN newest n ON n.sub_code = acc.new_sub_code
), units AS (
  SELECT numbered.*, base + k AS item_seq,
    substr(upper(brand), 1, 2) || substr(upper(item_main_type), 1, 2)
      || printf('%04d', year(received_at AT TIME ZONE 'UTC')) || printf('%04d', base + k) AS item_code
  FROM numbered, range(1, units + 1) t(k)
)
"""

VALIDATE_PRODUCTS_SQL = PRODUCT_REQUESTS_CTE + """
SELECT request_seq, decoded, len(errors) = 0 AS valid, errors FROM r
"""

LATEST_ITEM_SEQUENCE_SQL = PRODUCT_REQUESTS_CTE + SEEDS_CTE + """
SELECT sub_code, newest_code, seed FROM newest
"""

ALLOCATE_ITEM_CODES_SQL = PRODUCT_REQUESTS_CTE + SEEDS_CTE + """
SELECT request_seq, new_sub_code AS sub_code, item_seq, item_code FROM units
"""

ADD_PRODUCTS_SQL = PRODUCT_REQUESTS_CTE + SEEDS_CTE + f"""
SELECT request_seq, item_seq, item_code, new_sub_code AS sub_code, new_sub_code AS item_sub_type,
  name AS item_name, item_main_type, brand, status AS category, description,
  CASE WHEN inventory_id <> '' THEN inventory_id END AS inventory_id, received_at AS created_at,
  {stable_id_sql('item', 'request_seq', 'item_seq')} AS item_id
FROM units
"""

APPEND_ITEMS_SQL = PRODUCT_REQUESTS_CTE + SEEDS_CTE + f"""
SELECT item_id, item_code, sub_code, created_at, item_seq, status FROM stock_units
UNION ALL
SELECT {stable_id_sql('item', 'request_seq', 'item_seq')}, item_code, new_sub_code, received_at, item_seq,
  CAST(NULL AS VARCHAR)
FROM units
"""

OFFERED_CTE = """
, offered AS (
  SELECT request_seq, received_at, 'ItemMainType' AS type, item_main_type AS name FROM {src}
  UNION ALL SELECT request_seq, received_at, 'ItemSubType', new_sub_code FROM {src}
  UNION ALL SELECT request_seq, received_at, 'brand', brand FROM {src}
)
"""

REGISTER_ATTRIBUTES_SQL = PRODUCT_REQUESTS_CTE + OFFERED_CTE.format(src="acc") + f"""
SELECT type, name, request_seq AS first_request_seq, received_at AS created_at,
  {stable_id_sql('attribute', 'type', 'name')} AS attributes_id
FROM offered o
WHERE NOT EXISTS (SELECT 1 FROM attribute_dict a WHERE a.type = o.type AND a.name = o.name)
QUALIFY row_number() OVER (PARTITION BY type, name ORDER BY request_seq) = 1
"""

ATTRIBUTE_EXISTS_SQL = PRODUCT_REQUESTS_CTE + OFFERED_CTE.format(src="(SELECT * FROM r WHERE decoded)") + """
SELECT DISTINCT type, name,
  EXISTS (SELECT 1 FROM attribute_dict a WHERE a.type = o.type AND a.name = o.name) AS exists
FROM offered o
"""

VALIDATE_PRODUCT_UPDATES_SQL = f"""
WITH d AS ({decoded_route('updateProduct')})
SELECT request_seq, decoded, len(errors) = 0 AS valid, errors FROM (
  SELECT request_seq, decoded,
    CASE WHEN NOT decoded THEN [{{'field': 'body', 'message': 'invalid request'}}]
    ELSE list_filter([
      CASE WHEN clrdis NOT IN ('Yes', 'No') THEN {{'field': 'ClearDiscount', 'message': 'Should be Valid Yes or No'}} END,
      CASE WHEN clrunit NOT IN ('Yes', 'No') THEN {{'field': 'ClearUnit', 'message': 'Should be Valid Yes or No'}} END,
      CASE WHEN p_status NOT IN ('Yes', 'No')
           THEN {{'field': 'Clear ProductStatus', 'message': 'Should be Valid Yes or No'}} END,
      CASE WHEN pid = '' THEN {{'field': 'Product id', 'message': 'Product id id null'}} END
    ], lambda x: x IS NOT NULL) END AS errors
  FROM d)
"""

PRODUCTS_SQL = {
    "validate_products": VALIDATE_PRODUCTS_SQL,
    "latest_item_sequence": LATEST_ITEM_SEQUENCE_SQL,
    "allocate_item_codes": ALLOCATE_ITEM_CODES_SQL,
    "add_products": ADD_PRODUCTS_SQL,
    "append_items": APPEND_ITEMS_SQL,
    "register_attributes": REGISTER_ATTRIBUTES_SQL,
    "attribute_exists": ATTRIBUTE_EXISTS_SQL,
    "validate_product_updates": VALIDATE_PRODUCT_UPDATES_SQL,
}
