"""Pricing reports over stored rental lines.

Stored lines may repeat identically; every report counts a ``delivery_item_id`` once.
Pricing is a narrow projection (no shuffle); each report adds at most one shuffle for the
de-duplication and one for its grouping, both with map-side partial aggregation, so a
customer holding a large share of lines does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebook.functions import billing
from hirebook.functions.timeutil import DAY_US, trunc_div, ts_literal, utc_midnight, utc_month, whole_days


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``delivery_item_id``; repeated rows are identical copies."""
    return lines.dropDuplicates(["delivery_item_id"])


def priced_lines(lines: DataFrame, as_of) -> DataFrame:
    """Distinct lines priced as of a time (see :mod:`hirebook.functions.billing`)."""
    return billing.price(distinct_lines(lines), as_of)


def resolve_rental_dates(lines: DataFrame, as_of) -> DataFrame:
    resolved = billing.resolve_dates(distinct_lines(lines), as_of)
    return resolved.select("delivery_item_id", "placed", "returned", "returned_source")


def contract_amount(lines: DataFrame, as_of) -> DataFrame:
    return priced_lines(lines, as_of).select("delivery_item_id", "days_total", "generated_amount")


def accrued_amount(lines: DataFrame, as_of) -> DataFrame:
    return priced_lines(lines, as_of).select("delivery_item_id", "days_so_far", "current_amount")


def accrue_charges(lines: DataFrame, as_of) -> DataFrame:
    return priced_lines(lines, as_of).select(
        "delivery_item_id", "order_id", "customer_id", "placed", "returned",
        "days_total", "days_so_far", "generated_amount", "current_amount")


def _order_aggregates(lines: DataFrame, as_of) -> DataFrame:
    """Per order: line count, open lines, completion and priced totals.

    Lines are hash-partitioned once by ``order_id``; the de-duplication by
    ``(order_id, delivery_item_id)`` and the per-order aggregate both reuse that
    partitioning, so the largest table is shuffled a single time.
    """
    by_order = (lines.repartition("order_id")
                .dropDuplicates(["order_id", "delivery_item_id"]))
    priced = billing.price(by_order, as_of)
    completed = F.col("status").eqNullSafe("COMPLETED")
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(completed, 1).otherwise(0)).cast("long").alias("completed_count"),
        F.sum("generated_amount").alias("generated_total"),
        F.sum("current_amount").alias("current_total"),
    )


def order_totals(orders: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """One row per header with its lines' priced totals; no lines gives zeros."""
    per_order = _order_aggregates(lines, as_of)
    joined = orders.join(per_order, orders["delivery_id"] == per_order["order_id"], "left")
    return joined.select(
        "delivery_id", orders["customer_id"], "advance_amount",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("generated_total", F.lit(0)).cast("long").alias("generated_total"),
        F.coalesce("current_total", F.lit(0)).cast("long").alias("current_total"),
    )


def order_completion(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether every line of each order is exactly ``COMPLETED``; no lines is false."""
    per_order = (lines.select("order_id", "delivery_item_id", "status")
                 .repartition("order_id")
                 .dropDuplicates(["order_id", "delivery_item_id"])
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum(F.when(F.col("status").eqNullSafe("COMPLETED"), 1).otherwise(0))
                      .cast("long").alias("completed_count")))
    joined = orders.select("delivery_id").join(
        per_order, F.col("delivery_id") == F.col("order_id"), "left")
    line_count = F.coalesce("line_count", F.lit(0)).cast("long")
    completed = F.coalesce("completed_count", F.lit(0)).cast("long")
    return joined.select(
        "delivery_id",
        ((line_count > 0) & (completed == line_count)).alias("all_completed"),
        line_count.alias("line_count"), completed.alias("completed_count"))


def customer_accruals(lines: DataFrame, as_of) -> DataFrame:
    priced = priced_lines(lines, as_of)
    return priced.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("generated_amount").alias("generated_total"),
        F.sum("current_amount").alias("current_total"),
        F.sum(F.when(F.col("returned").isNull(), 1).otherwise(0)).cast("long").alias("unpriced_lines"),
    )


def monthly_revenue_by_site(lines: DataFrame, as_of) -> DataFrame:
    priced = priced_lines(lines, as_of).withColumn("month", utc_month(F.col("placed")))
    return priced.groupBy("inventory_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("generated_amount").alias("generated_total"),
        F.sum("current_amount").alias("current_total"),
    )


def overdue_rentals(lines: DataFrame, as_of) -> DataFrame:
    as_of_col = ts_literal(as_of)
    priced = priced_lines(lines, as_of_col)
    overdue = priced.filter((F.col("returned") < as_of_col) & ~F.col("status").eqNullSafe("COMPLETED"))
    return overdue.select(
        "delivery_item_id", "order_id", "customer_id", "item_id", "returned",
        whole_days(F.col("returned"), as_of_col).alias("days_overdue"), "current_amount")


def top_customers_by_accrual(lines: DataFrame, as_of, k: int) -> DataFrame:
    """The ``k`` customers with the largest accrued totals (a top-k report).

    The ordering is taken with a bounded top-k (``TakeOrderedAndProject``); only those
    ``k`` rows are ranked.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    totals = customer_accruals(lines, as_of).select("customer_id", "current_total")
    top = totals.orderBy(F.col("current_total").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("current_total").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "current_total")


def open_orders_snapshot(orders: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    per_order = (_order_aggregates(lines, as_of)
                 .withColumn("open_lines", F.col("line_count") - F.col("completed_count"))
                 .filter(F.col("open_lines") > 0))
    joined = orders.join(per_order, orders["delivery_id"] == per_order["order_id"], "inner")
    return joined.select(
        "delivery_id", orders["customer_id"], orders["status"],
        F.col("line_count").alias("lines"), "open_lines", "current_total")


# Day-indexed pricing for a series of as-of times ---------------------------------------
#
# For day D (as a UTC day number) the as-of time is 00:00 of D+1. Each line's contract and
# accrued amounts are then piecewise linear in D: a constant, rent * max(1, D + c) or
# rent * max(1, k - D), and for a fixed return the accrual switches to the contract on the
# return's day. Every piece [lo, hi) with value a + b*D becomes two events (+ at lo, - at hi),
# so the whole series is a per-day sum of events and a running sum over the days, with
# no expansion of lines by days.

_NEG, _POS = -(1 << 40), 1 << 40


def _piece(lo, hi, a, b):
    return F.struct(lo.cast("long").alias("lo"), hi.cast("long").alias("hi"),
                    a.cast("long").alias("a"), b.cast("long").alias("b"))


def _line_pieces(lines: DataFrame) -> DataFrame:
    L = F.lit
    rent = F.col("rent_amount")
    placed_us = F.unix_micros("placed_at")
    source = billing.returned_source(F.col("returned_at"), F.col("returned_str"))
    fixed_return = (F.when(source == "timestamp", F.col("returned_at"))
                    .when(source == "text", utc_midnight(billing.strict_date(F.col("returned_str")))))
    returned_us = F.unix_micros(fixed_return)
    p_day = F.floor(placed_us / L(DAY_US)).cast("long")
    c = L(1) - p_day - F.when(placed_us - p_day * L(DAY_US) > 0, 1).otherwise(0)
    r_day = F.floor(returned_us / L(DAY_US)).cast("long")
    contract = F.greatest(L(1).cast("long"), trunc_div(returned_us - placed_us, DAY_US))
    has_p = F.col("placed_at").isNotNull()
    kind = (F.when(source == "none", "N")
            .when(source == "unparseable", F.when(has_p, "UP").otherwise("U0"))
            .otherwise(F.when(has_p, "FP").otherwise("F0")))
    k = r_day - 1
    c1 = c + 1

    def whole(a):
        return _piece(L(_NEG), L(_POS), a, L(0))

    gen = [
        F.when(kind == "N", whole(F.col("generated_amount")))
         .when(kind == "FP", whole(rent * contract))
         .when(kind == "F0", _piece(L(_NEG), k, rent * k, -rent))
         .when(kind == "UP", _piece(L(_NEG), L(1) - c1, rent, L(0)))
         .otherwise(whole(rent)),
        F.when(kind == "F0", _piece(k, L(_POS), rent, L(0)))
         .when(kind == "UP", _piece(L(1) - c1, L(_POS), rent * c1, rent)),
    ]
    cur = [
        F.when(kind == "N", whole(F.col("current_amount")))
         .when(kind == "FP", _piece(L(_NEG), F.least(r_day, L(1) - c), rent, L(0)))
         .when(kind == "UP", _piece(L(_NEG), L(1) - c, rent, L(0)))
         .otherwise(whole(rent)),
        F.when(kind == "FP", _piece(L(1) - c, r_day, rent * c, rent))
         .when(kind == "UP", _piece(L(1) - c, L(_POS), rent * c, rent)),
        F.when(kind == "FP", _piece(r_day, L(_POS), rent * contract, L(0))),
    ]
    tagged = ([F.struct(L("g").alias("m"), p.alias("p")) for p in gen]
              + [F.struct(L("c").alias("m"), p.alias("p")) for p in cur])
    return lines.select(F.explode(F.array(*tagged)).alias("e")).select("e.m", "e.p.*")


def daily_accrual_series(lines: DataFrame, first_day, last_day) -> DataFrame:
    """Accrued and contract totals at the end of each day in ``[first_day, last_day]``."""
    spark = lines.sparkSession
    first = F.unix_date(F.to_date(F.lit(str(first_day))))
    last = F.unix_date(F.to_date(F.lit(str(last_day))))
    pieces = _line_pieces(distinct_lines(lines))
    clipped = (pieces.withColumn("lo", F.greatest("lo", first))
               .withColumn("hi", F.least("hi", last + 1))
               .filter(F.col("lo") < F.col("hi")))
    events = clipped.select(
        "m", F.explode(F.array(
            F.struct(F.col("lo").alias("d"), F.col("a").alias("da"), F.col("b").alias("db")),
            F.struct(F.col("hi").alias("d"), (-F.col("a")).alias("da"), (-F.col("b")).alias("db")),
        )).alias("ev")).select("m", "ev.*").filter(F.col("d") <= last)
    per_day = events.groupBy("d").agg(
        F.sum(F.when(F.col("m") == "g", F.col("da")).otherwise(0)).alias("ga"),
        F.sum(F.when(F.col("m") == "g", F.col("db")).otherwise(0)).alias("gb"),
        F.sum(F.when(F.col("m") == "c", F.col("da")).otherwise(0)).alias("ca"),
        F.sum(F.when(F.col("m") == "c", F.col("db")).otherwise(0)).alias("cb"))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("d"))
    # The series has one row per requested day, so this running sum spans a table whose
    # size is set by the date range, not by the data.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = days.join(per_day, "d", "left").na.fill(0, ["ga", "gb", "ca", "cb"])
    totals = series.select(
        "d",
        F.sum("ga").over(running).alias("ga"), F.sum("gb").over(running).alias("gb"),
        F.sum("ca").over(running).alias("ca"), F.sum("cb").over(running).alias("cb"))
    return totals.select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        (F.col("ca") + F.col("cb") * F.col("d")).cast("long").alias("current_total"),
        (F.col("ga") + F.col("gb") * F.col("d")).cast("long").alias("generated_total"))
