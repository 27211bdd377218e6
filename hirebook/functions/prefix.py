"""Running aggregates and neighbouring rows per key that stay parallel when one key holds most of the rows.

The order column is cut into blocks of a fixed width, so a row's block follows from the row
alone. Work inside a block is a window of one task; what crosses a block's border comes
from a table with one row per key and block. Rows without a key have no order to be in and
are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebook.functions.timeutil import DAY_US

# Widths of a block: consecutive requests of the log, and microseconds of rental starts.
REQUESTS, WEEK_US = 1 << 20, 7 * DAY_US


def _with_blocks(df: DataFrame, column: str, width: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(column) / width))


def _list(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else key


def aggregate_before(df: DataFrame, key: str | list[str], block_on: str, width: int, order: list[str], value: str,
                     how: str, alias: str) -> DataFrame:
    """Add ``alias`` = sum or max (``how``) of ``value`` over the key's rows earlier in ``order``.

    ``order`` starts with ``block_on``, a number cut into blocks of ``width``. The result
    combines the key's earlier blocks with a running aggregate inside the row's own block.
    NULL when nothing came before.
    """
    keys = _list(key)
    agg = {"sum": F.sum, "max": F.max}[how]
    tagged = _with_blocks(df, block_on, width)
    per_block = tagged.groupBy(*keys, "_block").agg(agg(value).alias("_block_agg"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "_block", agg("_block_agg").over(earlier_blocks).alias("_offset"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("_within", agg(value).over(within))
    joined = summed.join(offsets, [*keys, "_block"])
    if how == "sum":
        combined = F.when(F.col("_offset").isNull() & F.col("_within").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_offset", F.lit(0)) + F.coalesce("_within", F.lit(0)))
    else:
        combined = F.greatest("_offset", "_within")
    return joined.withColumn(alias, combined).drop("_block", "_within", "_offset")


def sum_before(df: DataFrame, key: str, order: str, width: int, value: str, alias: str) -> DataFrame:
    """Add ``alias`` = sum of ``value`` over rows of the same ``key`` earlier in ``order`` (0 when none).

    Rows equal in ``order`` may come in any order. See :func:`aggregate_before`.
    """
    out = aggregate_before(df, key, order, width, [order], value, "sum", alias)
    return out.withColumn(alias, F.coalesce(F.col(alias), F.lit(0)).cast("long"))


def _neighbour(df: DataFrame, key: str | list[str], block_on: str, width: int, order: list[str], fields: list[str],
               prefix: str, following: bool) -> DataFrame:
    """Add ``<prefix><field>`` from the key's next or previous row in ``order``, NULL where there is none.

    Inside a block the row comes from a window; at its border from the key's nearest
    non-empty block.
    """
    keys = _list(key)
    step, nearest = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    tagged = _with_blocks(df, block_on, width)
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    stepped = tagged.select("*", *[step(f).over(within).alias(f"_in_{f}") for f in fields],
                            step(F.lit(1)).over(within).isNull().alias("_at_border"))
    borders = tagged.groupBy(*keys, "_block").agg(nearest(F.struct(*fields), F.struct(*order)).alias("_border"))
    beyond = borders.select(*keys, "_block", step("_border").over(Window.partitionBy(*keys).orderBy("_block")).alias("_beyond"))
    joined = stepped.join(beyond, [*keys, "_block"])
    return joined.select(*df.columns, *[
        F.when(F.col("_at_border"), F.col(f"_beyond.{f}")).otherwise(F.col(f"_in_{f}")).alias(f"{prefix}{f}") for f in fields])


def next_in_order(df: DataFrame, key: str | list[str], block_on: str, width: int, order: list[str],
                  fields: list[str]) -> DataFrame:
    """Add ``next_<field>`` from the key's next row; ``order`` starts with ``block_on``."""
    return _neighbour(df, key, block_on, width, order, fields, "next_", True)


def previous_in_order(df: DataFrame, key: str | list[str], block_on: str, width: int, order: list[str],
                      fields: list[str]) -> DataFrame:
    """Add ``previous_<field>`` from the key's previous row; ``order`` starts with ``block_on``."""
    return _neighbour(df, key, block_on, width, order, fields, "previous_", False)
