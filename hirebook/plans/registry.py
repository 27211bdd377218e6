"""Stored queries and metadata-described updates.

``api_registry`` holds named SQL over the entity tables with a total order; ``api_specs``
holds, per api, the filter keys and operators a caller may use (type ``api``) or the
table, column and match column an update code writes (type ``update``). These metadata
tables are tiny and are the only rows ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebook.functions.predicates import OPERATORS, FilterError, apply_filters, column_type, predicate
from hirebook.sources.sinks import Output


def parse_api_specs(specs: DataFrame) -> DataFrame:
    """One typed row per spec, numbered within (api, type) in stored order."""
    stored = specs.withColumn("_order", F.monotonically_increasing_id())
    v = F.try_parse_json(F.col("fields"))
    parsed = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<")

    def key(name: str):
        return F.when(parsed, F.try_variant_get(v, f"$.{name}", "string"))

    is_api, is_update = F.col("type") == "api", F.col("type") == "update"
    # Specs are a small, fixed metadata table; numbering it needs its stored order.
    pos = F.row_number().over(Window.partitionBy("api", "type").orderBy("_order"))
    return stored.select(
        "api", "type", pos.cast("int").alias("pos"), parsed.alias("parsed"),
        F.when(is_api, key("key")).alias("spec_key"), F.when(is_api, key("condition")).alias("spec_condition"),
        F.when(is_update, key("table")).alias("target_table"), F.when(is_update, key("key")).alias("target_column"),
        F.when(is_update, key("id")).alias("match_column"))


def filter_specs(specs: DataFrame, api: str) -> list[tuple[bool, str | None, str | None]]:
    """The (parsed, key, condition) filter specs of one api, collected (metadata only)."""
    rows = parse_api_specs(specs).filter((F.col("api") == api) & (F.col("type") == "api")) \
        .orderBy("pos").collect()
    return [(r.parsed, r.spec_key, r.spec_condition) for r in rows]


def registered_filters(specs: DataFrame, api: str, params: dict[str, str],
                       strict: bool) -> list[tuple[str, str, str]]:
    """The filters a caller's parameters switch on; the spec picks the operator.

    With ``strict``, a spec row of the api that does not parse is an error; otherwise
    only the specs in use must be sound.
    """
    filters = []
    for parsed, key, condition in filter_specs(specs, api):
        if not parsed:
            if strict:
                raise FilterError(f"a filter spec of {api!r} is not valid JSON")
            continue
        value = params.get(key) if key is not None else None
        if value is None or value == "":
            continue
        if condition not in OPERATORS:
            raise FilterError(f"operator {condition!r} is not allowed")
        filters.append((key, condition, value))
    return filters


def dynamic_filter(table: DataFrame, specs: DataFrame, api: str, params: dict[str, str]) -> DataFrame:
    """Rows of ``table`` meeting every registered filter the parameters switch on."""
    return apply_filters(table, registered_filters(specs, api, params, strict=False))


def _page_bound(text: str | None, name: str) -> int | None:
    if text is None or text == "":
        return None
    if not text.isdigit():
        raise FilterError(f"{name} must be a non-negative integer, not {text!r}")
    return int(text)


def page(df: DataFrame, order_by: list[str], limit: str | None, offset: str | None) -> DataFrame:
    """Skip ``offset`` rows of the total order, then keep at most ``limit``."""
    ordered = df.orderBy(*order_by)
    skip, keep = _page_bound(offset, "page"), _page_bound(limit, "limit")
    if skip:
        ordered = ordered.offset(skip)
    if keep is not None:
        ordered = ordered.limit(keep)
    return ordered


def named_query(spark: SparkSession, registry: DataFrame, specs: DataFrame, tables: dict[str, DataFrame],
                api_type: str, params: dict[str, str], limit: str | None = None,
                page_offset: str | None = None) -> DataFrame:
    """Run a stored query by name, filter its output columns, then page it."""
    found = registry.filter(F.col("api_type") == api_type).select("query_text", "order_by").collect()
    if not found:
        raise KeyError(f"unknown api_type {api_type!r}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(found[0].query_text)
    filters = registered_filters(specs, api_type, params, strict=True)
    return page(apply_filters(result, filters), list(found[0].order_by), limit, page_offset)


def paginate(df: DataFrame, order_by: list[str], limit: str | None, offset: str | None) -> DataFrame:
    """One page of a totally ordered table, with each row's 1-based position in the order.

    The table is sorted into ranges and written once. A row's position is the number of rows
    in earlier ranges plus its place in its own, so only the ranges that hold the page are
    read again, however deep it lies.
    """
    skip, keep = _page_bound(offset, "page") or 0, _page_bound(limit, "limit")
    # These ids hold the number of the range above the lowest 33 bits, and the place in it below.
    in_order = df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    stored = Output(df.sparkSession, "paginate").write("in_order", in_order)
    counts = stored.groupBy(F.shiftright("_row", 33).alias("_range")).agg(F.count("*").alias("_rows"))
    # One row for each range, so a single window over all of them stays small.
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    ranges = counts.withColumn("_before", before).filter(F.col("_before") + F.col("_rows") > skip)
    position = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1
    wanted = position > skip
    if keep is not None:
        ranges = ranges.filter(F.col("_before") < skip + keep)
        wanted &= position <= skip + keep
    first, last = ranges.agg(F.min("_range"), F.max("_range")).first()
    held = F.lit(False) if first is None else F.col("_row").between(first << 33, (last + 1 << 33) - 1)
    rows = stored.filter(held).withColumn("_range", F.shiftright("_row", 33)).join(ranges, "_range")
    return rows.filter(wanted).select(*df.columns, position.alias("position"))


def latest_row(df: DataFrame, column: str, value: str, order_column: str, tie_breaks: list[str]) -> DataFrame:
    """The first matching row in descending order (NULLs first), or nothing."""
    ordering = [F.col(order_column).desc_nulls_first()] + [F.col(c).desc() for c in tie_breaks]
    return df.filter(F.col(column) == F.lit(value)).orderBy(*ordering).limit(1)


def joined_filter(base: DataFrame, base_name: str, tables: dict[str, DataFrame],
                  joins: list[dict[str, str]], predicates: list[tuple[str, str, str]],
                  columns: list[tuple[str, str]]) -> DataFrame:
    """Attach caller-described joins once each, then filter on ``table.column`` predicates.

    ``joins`` items are ``{table, left, right, how}`` with ``how`` inner or left; the left
    column belongs to the base table. ``columns`` lists ``(table.column, output name)``.
    """
    frames = {base_name: base.alias(base_name)}
    joined = frames[base_name]
    for spec in joins:
        how = spec["how"]
        if how not in ("inner", "left"):
            raise FilterError(f"join type {how!r} is not allowed")
        name = spec["table"]
        if name in frames:
            raise FilterError(f"table {name!r} is joined twice")
        other = tables[name].alias(name)
        frames[name] = other
        joined = joined.join(other, F.col(f"{base_name}.{spec['left']}") == F.col(f"{name}.{spec['right']}"), how)
    condition = F.lit(True)
    for qualified, operator, value in predicates:
        table, column = qualified.split(".", 1)
        if table not in frames:
            raise FilterError(f"unknown table {table!r}")
        dtype = column_type(tables.get(table, base), column)
        condition = condition & predicate(F.col(qualified), dtype, operator, value)
    return joined.filter(F.coalesce(condition, F.lit(False))).select(
        *[F.col(q).alias(alias) for q, alias in columns])
