"""Reports over stock units and the rental lines that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.functions.codes import item_code, unit_sequence
from hirebook.functions.prefix import WEEK_US, aggregate_before, next_in_order
from hirebook.functions.timeutil import ts_literal
from hirebook.operators.billing import distinct_lines, priced_lines
from hirebook.functions import billing


def fleet_status_summary(stock: DataFrame) -> DataFrame:
    return stock.groupBy("inventory_id", "item_main_type", "category", "status").agg(
        F.count(F.lit(1)).alias("units"), F.count("item_seq").alias("with_sequence"))


def duplicate_item_codes(stock: DataFrame) -> DataFrame:
    grouped = stock.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("units"), F.countDistinct("sub_code").alias("sub_codes"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))
    return grouped.filter(F.col("units") >= 2)


def format_item_codes(stock: DataFrame) -> DataFrame:
    """Each unit's code recomputed from brand, main type, year and sequence."""
    sequence = unit_sequence(F.col("item_seq"), F.col("item_code"))
    expected = F.when(sequence.isNotNull(),
                      item_code(F.col("brand"), F.col("item_main_type"), F.col("created_at"), sequence))
    return stock.select("item_id", "item_code", expected.alias("expected_code")).withColumn(
        "matches", F.when(F.col("expected_code").isNotNull(), F.col("expected_code") == F.col("item_code")))


def stock_reconciliation(stock: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Compare each unit's rented marking with the open lines naming it."""
    as_of_col = ts_literal(as_of)
    priced = priced_lines(lines, as_of_col)
    is_open = (~F.col("status").eqNullSafe("COMPLETED")) & (
        F.col("returned").isNull() | (F.col("returned") > as_of_col))
    open_counts = (priced.filter(F.col("item_id").isNotNull() & (F.col("item_id") != ""))
                   .groupBy("item_id")
                   .agg(F.count(F.when(is_open, F.lit(1))).alias("open_lines")))
    units = stock.select("item_id", (F.col("category").eqNullSafe("RENTED")
                                     & ~F.col("status").eqNullSafe("AVAILABLE")).alias("marked_rented"),
                         F.lit(True).alias("known"))
    joined = units.join(open_counts, "item_id", "full_outer")
    open_lines = F.coalesce("open_lines", F.lit(0)).cast("long")
    return joined.select(
        "item_id", F.coalesce("known", F.lit(False)).alias("known"), open_lines.alias("open_lines"),
        "marked_rented", (F.col("marked_rented") == (open_lines > 0)).alias("consistent"))


def _line_spans(lines: DataFrame, as_of, open_end) -> DataFrame:
    """Distinct lines with a non-empty unit id and their resolved span [start, end)."""
    priced = billing.resolve_dates(distinct_lines(lines), as_of)
    named = priced.filter(F.col("item_id").isNotNull() & (F.col("item_id") != ""))
    return named.withColumn("span_end", F.coalesce(F.col("returned"), open_end))


def item_utilization(stock: DataFrame, lines: DataFrame, window_start, window_end, as_of) -> DataFrame:
    """Share of a time window each unit spent on lines (overlapping lines count once).

    Per unit, spans are clipped to the window and merged as islands: a running maximum of
    earlier ends tells where a new island starts, so only the uncovered part of each span
    adds time. The running maximum is blocked by start time, so a unit named on most
    lines is still spread over many tasks.
    """
    start, end = ts_literal(window_start), ts_literal(window_end)
    spans = _line_spans(lines, as_of, end)
    start_us, end_us = F.unix_micros(start), F.unix_micros(end)
    clipped = spans.select(
        "item_id", "delivery_item_id",
        F.greatest(F.unix_micros("placed"), start_us).alias("s"),
        F.least(F.unix_micros("span_end"), end_us).alias("e"))
    prior = aggregate_before(clipped, "item_id", "s", WEEK_US, ["s", "e", "delivery_item_id"], "e", "max", "prior_end")
    covered = prior.withColumn(
        "new_us", F.greatest(F.lit(0).cast("long"),
                             F.col("e") - F.greatest(F.col("s"), F.coalesce("prior_end", F.col("s")))))
    per_unit = covered.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("new_us").alias("rented_us"))
    window_seconds = (end_us - start_us) / F.lit(1_000_000)
    joined = stock.select("item_id").join(per_unit, "item_id", "left")
    rented_seconds = F.coalesce(F.col("rented_us"), F.lit(0)).cast("double") / F.lit(1_000_000.0)
    return joined.select(
        "item_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        rented_seconds.alias("rented_seconds"), (rented_seconds / window_seconds).alias("utilization"))


# Lines are matched within (unit, time bucket); a line is present in every bucket that its span
# touches and a line of the unit starts in, and each pair is kept only in the bucket of the
# later start, so a pair is emitted once and candidates are limited to lines active in the
# same bucket rather than every pair of lines on a unit. Long rentals are not copied into
# the many weeks in which nothing else starts.
BUCKET_US = 7 * 86_400_000_000


def in_start_buckets(spans: DataFrame) -> DataFrame:
    """Each span once for every ``bucket`` that it touches and that a span of its unit starts in."""
    first = F.floor(F.col("s") / BUCKET_US)
    starts = spans.groupBy("item_id").agg(F.collect_set(first).alias("starts"))
    touched = F.filter("starts", lambda b: (b >= first) & (F.col("e").isNull() | (b <= F.floor((F.col("e") - 1) / BUCKET_US))))
    return spans.join(starts, "item_id").withColumn("bucket", F.explode(touched)).drop("starts")


def double_booked_items(lines: DataFrame, as_of) -> DataFrame:
    spans = billing.resolve_dates(distinct_lines(lines), as_of) \
        .filter(F.col("item_id").isNotNull() & (F.col("item_id") != "")) \
        .select("delivery_item_id", "order_id", "item_id",
                F.unix_micros("placed").alias("s"), F.unix_micros("returned").alias("e")) \
        .filter(F.col("e").isNull() | (F.col("e") > F.col("s")))
    buckets = in_start_buckets(spans)
    a = buckets.select([F.col(c).alias(f"a_{c}") for c in buckets.columns])
    b = buckets.select([F.col(c).alias(f"b_{c}") for c in buckets.columns])
    pairs = a.join(b, (F.col("a_item_id") == F.col("b_item_id")) & (F.col("a_bucket") == F.col("b_bucket"))
                   & (F.col("a_delivery_item_id") < F.col("b_delivery_item_id")))
    later_start = F.greatest("a_s", "b_s")
    overlap = pairs.filter(
        (F.col("a_order_id") != F.col("b_order_id"))
        & (F.col("a_e").isNull() | (F.col("a_e") > F.col("b_s")))
        & (F.col("b_e").isNull() | (F.col("b_e") > F.col("a_s")))
        & (F.floor(later_start / BUCKET_US) == F.col("a_bucket")))
    earlier_end = F.when(F.col("a_e").isNull(), F.col("b_e")).when(F.col("b_e").isNull(), F.col("a_e")) \
        .otherwise(F.least("a_e", "b_e"))
    return overlap.select(
        F.col("a_delivery_item_id").alias("line_a"), F.col("b_delivery_item_id").alias("line_b"),
        F.col("a_item_id").alias("item_id"), F.timestamp_micros(later_start).alias("overlap_start"),
        F.timestamp_micros(earlier_end).alias("overlap_end"))


def idle_time_between_rentals(lines: DataFrame, as_of) -> DataFrame:
    """Per unit, the gap from each line's return to the next line's start.

    The next line comes from a blocked ``lead`` (by start time), so a unit named on most
    lines is still spread over many tasks.
    """
    spans = billing.resolve_dates(distinct_lines(lines), as_of) \
        .filter(F.col("item_id").isNotNull() & (F.col("item_id") != "")) \
        .select("item_id", "delivery_item_id", "placed", "returned", F.unix_micros("placed").alias("placed_us"))
    nxt = next_in_order(spans, "item_id", "placed_us", WEEK_US, ["placed_us", "delivery_item_id"],
                        ["delivery_item_id", "placed"])
    return nxt.filter(F.col("next_delivery_item_id").isNotNull()).select(
        "item_id", "delivery_item_id", "next_delivery_item_id",
        (F.unix_micros("next_placed") - F.unix_micros("returned")).alias("idle_us"))


def revenue_by_brand(lines: DataFrame, stock: DataFrame, as_of) -> DataFrame:
    priced = priced_lines(lines, as_of)
    brands = stock.select("item_id", "brand")
    joined = priced.join(brands, "item_id", "left")
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("item_id").alias("units"),
        F.sum("generated_amount").alias("generated_total"), F.sum("current_amount").alias("current_total"))


def rental_duration_quantiles(lines: DataFrame, stock: DataFrame, as_of) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of contract days per sub code.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 10000, rank error
    within 1/10000 of n), merged map-side, so no group is collected whole.
    """
    priced = priced_lines(lines, as_of).filter(F.col("returned").isNotNull())
    joined = priced.join(stock.select("item_id", "sub_code"), "item_id", "inner")
    q = F.percentile_approx("days_total", [0.5, 0.9, 0.99], 10000)
    agg = joined.groupBy("sub_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select("sub_code", "lines", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))
