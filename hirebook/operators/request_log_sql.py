"""Reference SQL (DuckDB dialect) for the request-log reports."""

from __future__ import annotations

from hirebook.sources.requests import ROUTE_FIELDS
from hirebook.sources.requests_sql import body_json, decode_error, decoded_route

REQUEST_RETRIES_SQL = """
SELECT route, body, CAST(count(*) AS BIGINT) AS copies, min(request_seq) AS first_request_seq,
  max(request_seq) AS last_request_seq
FROM request_log WHERE body IS NOT NULL AND body <> '' GROUP BY route, body HAVING count(*) >= 2
"""

# Brute force running maximum; threshold ten minutes.
LATE_REQUESTS_SQL = """
SELECT request_seq, route, received_at, lag_us FROM (
  SELECT request_seq, route, received_at,
    epoch_us(max(received_at) OVER (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
      - epoch_us(received_at) AS lag_us
  FROM request_log)
WHERE lag_us > 600000000
"""

VALIDATE_ADDRESSES_SQL = f"""
SELECT request_seq, len(errors) = 0 AS valid, errors FROM (
  SELECT request_seq, list_filter([
    CASE WHEN strlen(pin) <> 6 THEN {{'field': 'Pincode', 'message': 'invalid pincode'}} END,
    CASE WHEN strlen(address1) < 3 THEN {{'field': 'Address1', 'message': 'invalid address'}} END,
    CASE WHEN strlen(address2) < 3 THEN {{'field': 'Address2', 'message': 'invalid address'}} END,
    CASE WHEN strlen(address3) < 3 THEN {{'field': 'Address3', 'message': 'invalid address'}} END,
    CASE WHEN strlen(country) < 2 THEN {{'field': 'Country', 'message': 'invalid Country'}} END,
    CASE WHEN strlen(state) < 2 THEN {{'field': 'State', 'message': 'invalid State'}} END
  ], lambda x: x IS NOT NULL) AS errors
  FROM ({decoded_route('addAddress')}) WHERE decoded)
"""

_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
_PHONE = r"\+?[1-9][0-9]{1,14}"
_INVALID = {
    "addOrder": "status NOT IN ('NOT_INITIATED', 'INITIATED', 'DECLINED')",
    "addProduct": ("name = '' OR category = '' OR units <= 0 OR description = '' OR category NOT IN "
                   "('NOT_INITIATED', 'RENTED', 'DAMAGED', 'AVAILABLE', 'WORN_OUT')"),
    "register": (f"strlen(firstname) < 2 OR strlen(password) < 6 OR firstname = '' OR email = '' "
                 f"OR password = '' OR phone = '' OR NOT regexp_full_match(email, '{_EMAIL}') "
                 f"OR NOT regexp_full_match(phone, '{_PHONE}')"),
    "updateProduct": ("clrdis NOT IN ('Yes', 'No') OR clrunit NOT IN ('Yes', 'No') "
                      "OR p_status NOT IN ('Yes', 'No') OR pid = ''"),
    "addAddress": ("strlen(pin) <> 6 OR strlen(address1) < 3 OR strlen(address2) < 3 OR strlen(address3) < 3 "
                   "OR strlen(country) < 2 OR strlen(state) < 2"),
}
_JUDGED = " UNION ALL ".join(
    f"SELECT '{route}' AS route, received_at, decoded, "
    f"{'decoded AND (' + _INVALID[route] + ')' if route in _INVALID else 'false'} AS invalid "
    f"FROM ({decoded_route(route)})" for route in ROUTE_FIELDS)
_UNKNOWN = "', '".join(ROUTE_FIELDS)

REJECT_SUMMARY_SQL = f"""
WITH judged AS (
  {_JUDGED}
  UNION ALL SELECT route, received_at, false, false FROM request_log WHERE route NOT IN ('{_UNKNOWN}')
)
SELECT route, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE NOT decoded) AS BIGINT) AS undecodable,
  CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE decoded AND NOT invalid) AS BIGINT) AS passed
FROM judged GROUP BY ALL
"""

REQUEST_LOG_SQL = {
    "request_retries": REQUEST_RETRIES_SQL,
    "late_requests": LATE_REQUESTS_SQL,
    "validate_addresses": VALIDATE_ADDRESSES_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
}
