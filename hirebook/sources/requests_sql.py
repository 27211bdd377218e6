"""Reference SQL (DuckDB dialect) for decoding request bodies, built from the route schemas.

The fragments state the decoding rules of :mod:`hirebook.sources.requests` with DuckDB's
JSON functions; tests compare them with the Spark decoder.
"""

from __future__ import annotations

from hirebook.sources.requests import (BOOL, INT, LINES, NUMBER, ORDER_LINE_FIELDS, ROUTE_FIELDS, STRING,
                                       STRINGS, TIME)

RFC3339_RE2 = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"


def body_json(body: str = "body") -> str:
    """The body as JSON text, with NULL and '' read as an empty object."""
    return f"(CASE WHEN {body} IS NULL OR {body} = '' THEN '{{}}' ELSE {body} END)"


def _type_ok(kind: str, j: str, path: str) -> str:
    t = f"json_type({j}, '{path}')"
    missing = f"({t} IS NULL OR {t} = 'NULL')"
    if kind == STRING:
        ok = f"{t} = 'VARCHAR'"
    elif kind == INT:
        ok = (f"({t} IN ('BIGINT', 'UBIGINT') "
              f"AND try_cast(json_extract_string({j}, '{path}') AS BIGINT) IS NOT NULL)")
    elif kind == NUMBER:
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    elif kind == BOOL:
        ok = f"{t} = 'BOOLEAN'"
    elif kind == STRINGS:
        ok = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
              f"json_extract({j}, '{path}[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))")
    elif kind == TIME:
        text = f"json_extract_string({j}, '{path}')"
        ok = (f"({t} = 'VARCHAR' AND regexp_full_match({text}, '{RFC3339_RE2}') "
              f"AND try_cast({text} AS TIMESTAMPTZ) IS NOT NULL)")
    elif kind == LINES:
        checks = " AND ".join(_type_ok(k, "e", f"$.{n}") for n, k in ORDER_LINE_FIELDS)
        ok = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract({j}, '{path}[*]'), "
              f"lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND {checks}))), true))")
    else:
        raise ValueError(kind)
    return f"({missing} OR {ok})"


def decode_error(route: str, j: str = "j") -> str:
    """SQL text: NULL when the body decodes, else a description of the first failure."""
    parts = [f"WHEN NOT json_valid({j}) THEN 'body is not valid JSON'",
             f"WHEN json_type({j}) <> 'OBJECT' THEN 'body is not a JSON object'"]
    for name, kind in ROUTE_FIELDS[route]:
        parts.append(f"WHEN NOT {_type_ok(kind, j, '$.' + name)} THEN 'field {name} has the wrong JSON type'")
    return "(CASE " + " ".join(parts) + " END)"


def field_value(kind: str, j: str, path: str) -> str:
    if kind == STRING:
        return f"coalesce(json_extract_string({j}, '{path}'), '')"
    if kind == INT:
        return f"coalesce(CAST(json_extract({j}, '{path}') AS BIGINT), 0)"
    if kind == NUMBER:
        return f"coalesce(CAST(json_extract({j}, '{path}') AS DOUBLE), 0.0)"
    if kind == BOOL:
        return f"coalesce(CAST(json_extract({j}, '{path}') AS BOOLEAN), false)"
    if kind == STRINGS:
        return f"coalesce(CAST(json_extract({j}, '{path}') AS VARCHAR[]), [])"
    if kind == TIME:
        return f"try_cast(json_extract_string({j}, '{path}') AS TIMESTAMPTZ)"
    raise ValueError(kind)


def decoded_route(route: str) -> str:
    """A SELECT of one route's rows: request_seq, received_at, decoded, error, fields."""
    fields = ", ".join(f"CASE WHEN err IS NULL THEN {field_value(k, 'jv', '$.' + n)} END AS {n}"
                       for n, k in ROUTE_FIELDS[route] if k != LINES)
    if any(k == LINES for _, k in ROUTE_FIELDS[route]):
        fields += ", CAST(json_extract(jv, '$.items') AS JSON) AS items_json"
    return (f"SELECT request_seq, received_at, err IS NULL AS decoded, err AS error, {fields} FROM ("
            f"SELECT *, CASE WHEN err IS NULL THEN j END AS jv FROM ("
            f"SELECT *, {decode_error(route)} AS err FROM ("
            f"SELECT request_seq, received_at, {body_json()} AS j FROM request_log WHERE route = '{route}')))")


def stable_id_sql(namespace: str, *parts: str) -> str:
    """The deterministic uuid-shaped id of :func:`hirebook.functions.ids.stable_id`."""
    key = " || chr(31) || ".join([f"'{namespace}'"] + [f"CAST({p} AS VARCHAR)" for p in parts])
    h = f"sha256({key})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


_INGEST_CASES = " ".join(
    f"WHEN route = '{route}' THEN {decode_error(route)}" for route in ROUTE_FIELDS)

INGEST_REQUESTS_SQL = f"""
SELECT request_seq, route, err IS NULL AS decoded, err AS error FROM (
  SELECT request_seq, route, CASE {_INGEST_CASES} ELSE 'unknown route' END AS err
  FROM (SELECT request_seq, route, {body_json()} AS j FROM request_log))
"""
