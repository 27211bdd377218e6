"""The rental pricing rule as Column expressions.

A line's start is ``placed_at``, or the as-of time when it is missing. Its return is
``returned_at``; failing that the typed ``returned_str`` read strictly as ``yyyy-MM-dd``
(UTC midnight); text that is not such a date means "one day after as-of"; no text means
no return. With a return, the contract runs whole 24-hour periods from start to return
(at least one) and accrues whole periods up to as-of (at least one), capped at the
contract once as-of is past the return. Without a return the stored amounts stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions.timeutil import DAY_US, plus_micros, ts_literal, utc_midnight, whole_days

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date with nothing around it, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def returned_source(returned_at: Column, returned_str: Column) -> Column:
    """Where the return time comes from: timestamp, none, text or unparseable."""
    return (F.when(returned_at.isNotNull(), F.lit("timestamp"))
            .when(returned_str.isNull() | (returned_str == ""), F.lit("none"))
            .when(strict_date(returned_str).isNotNull(), F.lit("text"))
            .otherwise(F.lit("unparseable")))


def resolved_placed(placed_at: Column, as_of: Column) -> Column:
    return F.coalesce(placed_at, as_of)


def resolved_returned(returned_at: Column, returned_str: Column, as_of: Column,
                      source: Column | None = None) -> Column:
    """The resolved return time; ``source`` may pass an already computed returned_source."""
    if source is None:
        source = returned_source(returned_at, returned_str)
    return (F.when(source == "timestamp", returned_at)
            .when(source == "text", utc_midnight(strict_date(returned_str)))
            .when(source == "unparseable", plus_micros(as_of, DAY_US)))


def days_total(placed: Column, returned: Column) -> Column:
    return F.when(returned.isNotNull(), F.greatest(F.lit(1).cast("long"), whole_days(placed, returned)))


def days_so_far(placed: Column, returned: Column, as_of: Column) -> Column:
    return F.when(
        returned.isNotNull(),
        F.when(as_of > returned, days_total(placed, returned))
        .otherwise(F.greatest(F.lit(1).cast("long"), whole_days(placed, as_of))),
    )


def resolve_dates(df: DataFrame, as_of) -> DataFrame:
    """Add ``placed``, ``returned`` and ``returned_source`` to a table of lines."""
    as_of = ts_literal(as_of)
    return (df.withColumn("returned_source", returned_source(F.col("returned_at"), F.col("returned_str")))
              .withColumn("placed", resolved_placed(F.col("placed_at"), as_of))
              .withColumn("returned", resolved_returned(F.col("returned_at"), F.col("returned_str"), as_of,
                                                        F.col("returned_source"))))


def price(df: DataFrame, as_of) -> DataFrame:
    """Resolve dates and price every line as of a time.

    Adds ``placed``, ``returned``, ``returned_source``, ``days_total`` and ``days_so_far``,
    and replaces ``generated_amount`` and ``current_amount`` with the priced amounts.
    ``as_of`` may be a literal instant or a per-row timestamp column.
    """
    as_of = ts_literal(as_of)
    priced = resolve_dates(df, as_of)
    placed, returned = F.col("placed"), F.col("returned")
    priced = (priced.withColumn("days_total", days_total(placed, returned))
                    .withColumn("days_so_far", days_so_far(placed, returned, as_of)))
    has_return = returned.isNotNull()
    return (priced
            .withColumn("generated_amount", F.when(has_return, F.col("rent_amount") * F.col("days_total"))
                        .otherwise(F.col("generated_amount")))
            .withColumn("current_amount", F.when(has_return, F.col("rent_amount") * F.col("days_so_far"))
                        .otherwise(F.col("current_amount"))))
