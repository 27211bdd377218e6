"""Caller filters as typed Column predicates.

A filter is ``column operator value`` where the value is caller text. The text is always a
literal cast to the column's type, never SQL, so ``x' OR '1'='1`` only matches that exact
text. NULL column values fail every operator but ``IS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The operators a filter spec may name.
OPERATORS = ["=", "<>", "!=", "<", "<=", ">", ">=", "LIKE", "ILIKE", "IN", "BETWEEN", "IS"]


class FilterError(ValueError):
    """A filter names an unknown column or operator, or a value the operator cannot take."""


def _typed(value: str, dtype: T.DataType) -> Column:
    literal = F.lit(value)
    if isinstance(dtype, T.StringType):
        return literal
    return literal.try_cast(dtype)


def column_type(df: DataFrame, column: str) -> T.DataType:
    fields = {f.name: f.dataType for f in df.schema.fields}
    if column not in fields:
        raise FilterError(f"no output column {column!r}")
    return fields[column]


def predicate(col: Column, dtype: T.DataType, operator: str, value: str) -> Column:
    """The predicate ``col operator value`` with the value as a typed literal."""
    if operator in ("=", "<>", "!=", "<", "<=", ">", ">="):
        lit = _typed(value, dtype)
        return {"=": col == lit, "<>": col != lit, "!=": col != lit, "<": col < lit, "<=": col <= lit,
                ">": col > lit, ">=": col >= lit}[operator]
    if operator == "LIKE":
        return col.cast("string").like(value)
    if operator == "ILIKE":
        return col.cast("string").ilike(value)
    if operator == "IN":
        return col.isin(*[_typed(v, dtype) for v in value.split(",")])
    if operator == "BETWEEN":
        bounds = value.split(",")
        if len(bounds) != 2:
            raise FilterError("BETWEEN takes 'low,high'")
        return col.between(_typed(bounds[0], dtype), _typed(bounds[1], dtype))
    if operator == "IS":
        if value == "NULL":
            return col.isNull()
        if value == "NOT NULL":
            return col.isNotNull()
        raise FilterError("IS takes 'NULL' or 'NOT NULL'")
    raise FilterError(f"operator {operator!r} is not allowed")


def apply_filters(df: DataFrame, filters: list[tuple[str, str, str]]) -> DataFrame:
    """Keep rows meeting every ``(column, operator, value)`` filter."""
    condition = F.lit(True)
    for column, operator, value in filters:
        condition = condition & predicate(df[column], column_type(df, column), operator, value)
    return df.filter(F.coalesce(condition, F.lit(False)))
