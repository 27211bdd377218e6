"""Decoding logged request bodies into typed rows, JVM-side.

Each route has a fixed body schema. A body decodes when it is a JSON object whose listed
keys carry the right JSON type: text for strings, a whole number (no fraction or exponent)
for ints, any number for numbers, true/false for booleans, arrays of text for lists, and
RFC 3339 text for times. JSON null is allowed anywhere; absent keys and nulls take zero
values (``''``, 0, false, an empty list, no time). Unlisted keys are ignored and a repeated
key keeps its last value. A NULL or empty body is ``{}``.

Bodies are parsed once into Spark's VARIANT type; types are checked with
``schema_of_variant`` and values read with ``variant_get``, so decoding runs inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING, INT, NUMBER, BOOL, STRINGS, TIME, LINES = "string", "int", "number", "bool", "strings", "time", "lines"

ORDER_LINE_FIELDS: list[tuple[str, str]] = [
    ("item_newid", STRING), ("returned_str", STRING), ("status", STRING), ("condition_out", STRING),
    ("condition_in", STRING), ("rent_amount", INT), ("generated_amount", INT), ("current_amount", INT),
    ("before_images", STRINGS), ("after_images", STRINGS), ("placed_at", TIME), ("returned_at", TIME),
]

ACCOUNT_FIELDS = [("email", STRING), ("firstname", STRING), ("lastname", STRING), ("phone", STRING),
                  ("password", STRING), ("password_hash", STRING)]

ROUTE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "addOrder": [
        ("customer_id", STRING), ("inventory_id", STRING), ("status", STRING), ("notes", STRING),
        ("contact_name", STRING), ("contact_number", STRING), ("shipping_address", STRING),
        ("advance_amount", INT), ("items", LINES),
    ],
    "addProduct": [
        ("name", STRING), ("main_code", STRING), ("sub_code", STRING), ("new_sub_code", STRING),
        ("category", STRING), ("status", STRING), ("description", STRING), ("brand", STRING),
        ("inventory_id", STRING), ("year", STRING), ("item_main_type", STRING), ("units", INT),
    ],
    "updateOrder": [("order_id", STRING), ("status", STRING)],
    "genericStatusUpdate": [("code", STRING), ("status", STRING), ("idvalue", STRING)],
    "register": ACCOUNT_FIELDS,
    "patchUser": ACCOUNT_FIELDS,
    "updateProduct": [
        ("pid", STRING), ("description", STRING), ("clrdis", STRING), ("clrunit", STRING),
        ("p_status", STRING), ("units", NUMBER), ("tax", NUMBER), ("amount", NUMBER),
        ("discount", NUMBER), ("status", BOOL),
    ],
    "addAddress": [("address1", STRING), ("address2", STRING), ("address3", STRING), ("pin", STRING),
                   ("country", STRING), ("state", STRING)],
}

RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_SPARK_TYPES = {STRING: T.StringType(), INT: T.LongType(), NUMBER: T.DoubleType(), BOOL: T.BooleanType(),
                STRINGS: T.ArrayType(T.StringType()), TIME: T.TimestampType()}


def line_type() -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in ORDER_LINE_FIELDS])


def route_schema(route: str) -> T.StructType:
    """Spark type of the decoded body of a route."""
    fields = []
    for name, kind in ROUTE_FIELDS[route]:
        dtype = T.ArrayType(line_type()) if kind == LINES else _SPARK_TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def _type_ok(kind: str, fv: Column, t: Column) -> Column:
    """Whether one extracted value (a VARIANT, NULL when absent) of type ``t`` has the listed JSON type."""
    missing = fv.isNull() | (t == "VOID")
    if kind == STRING:
        ok = t == "STRING"
    elif kind == INT:
        ok = t == "BIGINT"
    elif kind == NUMBER:
        ok = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elif kind == BOOL:
        ok = t == "BOOLEAN"
    elif kind == STRINGS:
        ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    elif kind == TIME:
        text = F.try_variant_get(fv, "$", "string")
        ok = (t == "STRING") & text.rlike(RFC3339) & text.try_cast("timestamp").isNotNull()
    else:
        raise ValueError(kind)
    return missing | ok


def _value(kind: str, fv: Column) -> Column:
    """The zero-defaulted typed value of one extracted field."""
    if kind == STRING:
        return F.coalesce(F.try_variant_get(fv, "$", "string"), F.lit(""))
    if kind == INT:
        return F.coalesce(F.try_variant_get(fv, "$", "bigint"), F.lit(0).cast("long"))
    if kind == NUMBER:
        return F.coalesce(F.try_variant_get(fv, "$", "double"), F.lit(0.0))
    if kind == BOOL:
        return F.coalesce(F.try_variant_get(fv, "$", "boolean"), F.lit(False))
    if kind == STRINGS:
        return F.coalesce(F.try_variant_get(fv, "$", "array<string>"), F.array().cast("array<string>"))
    if kind == TIME:
        return F.try_variant_get(fv, "$", "string").try_cast("timestamp")
    raise ValueError(kind)


def _lines_staged(items: Column) -> Column:
    """Each element of an ``items`` value as a struct of its type and its fields' values and types.

    Every element field is extracted once and typed once; checks and conversions then
    read the struct, so no JSON value is re-parsed.
    """
    elements = F.try_variant_get(items, "$", "array<variant>")
    extracted = F.transform(elements, lambda e: F.struct(
        F.schema_of_variant(e).alias("_t"),
        *[F.try_variant_get(e, f"$.{n}", "variant").alias(n) for n, _ in ORDER_LINE_FIELDS]))
    return F.transform(extracted, lambda s: F.struct(
        s["_t"].alias("_t"),
        *[s[n].alias(n) for n, _ in ORDER_LINE_FIELDS],
        *[F.schema_of_variant(s[n]).alias(f"_t_{n}") for n, _ in ORDER_LINE_FIELDS]))


def _lines_ok(fv: Column, t: Column, staged: Column) -> Column:
    def element_ok(s: Column) -> Column:
        ok = s["_t"].isNull() | s["_t"].startswith("OBJECT<") | (s["_t"] == "VOID")
        for name, kind in ORDER_LINE_FIELDS:
            ok = ok & _type_ok(kind, s[name], s[f"_t_{name}"])
        return ok
    return fv.isNull() | (t == "VOID") | (t.startswith("ARRAY<") & F.forall(staged, element_ok))


def _lines_value(staged: Column) -> Column:
    return F.coalesce(
        F.transform(staged, lambda s: F.struct(*[_value(k, s[n]).alias(n) for n, k in ORDER_LINE_FIELDS])),
        F.array().cast(T.ArrayType(line_type())))


def decode_frame(df: DataFrame, routes: list[str], route_col: str = "route", body_col: str = "body") -> DataFrame:
    """Add ``decoded``, ``error`` and, per route, a typed body struct ``_body_<route>``.

    The work is staged so each step reads the previous one's columns: the body is parsed
    once, each listed key is extracted once and typed once, then checked and converted.
    Rows of other routes (or of unknown routes) get NULL structs.
    """
    names: dict[str, set[str]] = {}
    for route in routes:
        for name, kind in ROUTE_FIELDS[route]:
            names.setdefault(name, set()).add(kind)
    body = F.col(body_col)
    text = F.when(body.isNull() | (body == ""), F.lit("{}")).otherwise(body)
    # Parsed as the first of two elements: anything after the body's own value shifts or breaks the second.
    framed = df.withColumn("_framed", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))
    alone = (F.try_variant_get("_framed", "$[1]", "string") == "end") & F.try_variant_get("_framed", "$[2]", "variant").isNull()
    staged = framed.withColumn("_v", F.when(alone, F.try_variant_get("_framed", "$[0]", "variant")))
    users = {n: [r for r in routes if any(name == n for name, _ in ROUTE_FIELDS[r])] for n in names}

    def extract(name: str) -> Column:
        value = F.try_variant_get(F.col("_v"), f"$.{name}", "variant")
        # A key is only read for rows whose route lists it.
        return value if len(users[name]) == len(routes) else F.when(F.col(route_col).isin(users[name]), value)

    staged = staged.select("*", F.schema_of_variant("_v").alias("_vt"), *[
        extract(n).alias(f"_f_{n}") for n in sorted(names)])
    staged = staged.select("*", *[F.schema_of_variant(f"_f_{n}").alias(f"_t_{n}") for n in sorted(names)])
    if any(LINES in kinds for kinds in names.values()):
        staged = staged.withColumn("_lines", _lines_staged(F.col("_f_items")))
    error = F.lit("unknown route")
    outputs = []
    for route in routes:
        route_error = (F.when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
                       .when(~F.col("_vt").startswith("OBJECT<"), F.lit("body is not a JSON object")))
        values = []
        for name, kind in ROUTE_FIELDS[route]:
            fv, t = F.col(f"_f_{name}"), F.col(f"_t_{name}")
            ok = _lines_ok(fv, t, F.col("_lines")) if kind == LINES else _type_ok(kind, fv, t)
            route_error = route_error.when(~ok, F.lit(f"field {name} has the wrong JSON type"))
            values.append((_lines_value(F.col("_lines")) if kind == LINES else _value(kind, fv)).alias(name))
        is_route = F.col(route_col) == route
        error = F.when(is_route, route_error).otherwise(error)
        outputs.append(F.when(is_route & route_error.isNull(), F.struct(*values)).alias(f"_body_{route}"))
    helper = ["_framed", "_v", "_vt", "_lines"] + [f"_f_{n}" for n in names] + [f"_t_{n}" for n in names]
    result = staged.select("*", error.alias("error"), *outputs).drop(*helper)
    # Later filters on the verdict would otherwise be pushed below this point with the
    # whole decoding copied into them, decoding every body again in the scan. A filter
    # is never pushed below a generator's output, so the decoded row passes through a
    # one-element inline.
    fenced = result.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in result.columns]))))
    return fenced.withColumn("decoded", F.col("error").isNull())


def decode_requests(log: DataFrame, route: str) -> DataFrame:
    """Rows of one route with ``decoded``, ``error`` and the body's typed fields as columns.

    Undecodable rows keep their place with NULL fields, so callers can report them.
    """
    if route not in ROUTE_FIELDS:
        raise KeyError(f"unknown route {route!r}")
    rows = log.filter(F.col("route") == route).select("request_seq", "route", "received_at", "body")
    decoded = decode_frame(rows, [route])
    return decoded.select("request_seq", "route", "received_at", "decoded", "error", f"_body_{route}.*")


# A password in the text of a body, whole or cut off, whatever its type.
PASSWORD_TEXT = r'("password"\s*:\s*)("(?:[^"\\]|\\.)*"?|[^\s,}\]]*)'


def without_password(body: Column) -> Column:
    """A stored request body whose password is blank."""
    return F.regexp_replace(body, PASSWORD_TEXT, '$1""')


def typed_requests(log: DataFrame) -> DataFrame:
    """Each request with its verdict and, in a column for each route, its typed body; without passwords.

    Bodies are decoded once. Written as a table, it serves every job over the log.
    """
    decoded = decode_frame(log.select("request_seq", "route", "received_at", "body"), list(ROUTE_FIELDS))
    bodies = [F.col(f"_body_{r}").dropFields("password") if ("password", STRING) in fields else F.col(f"_body_{r}")
              for r, fields in ROUTE_FIELDS.items()]
    return decoded.select("request_seq", "route", "received_at", without_password(F.col("body")).alias("body"), "error", "decoded",
                          *[body.alias(route) for route, body in zip(ROUTE_FIELDS, bodies)])


def typed_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """One table of typed bodies for each route, and ``rejects`` with what does not decode and why."""
    tables = {route: typed.filter(F.col("decoded") & (F.col("route") == route)).select("request_seq", "route", "received_at", f"{route}.*")
              for route in ROUTE_FIELDS}
    return tables | {"rejects": typed.filter("not decoded").select("request_seq", "route", "received_at", "body", "error")}


def ingest_requests(log: DataFrame) -> DataFrame:
    """One row per logged request: whether its body decodes by its route's schema."""
    return typed_requests(log).select("request_seq", "route", "decoded", "error")
