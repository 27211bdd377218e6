"""Planning reports: what is free to book, what customers owe by month, and what will be rented."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebook.functions import billing
from hirebook.functions.prefix import WEEK_US, aggregate_before
from hirebook.functions.timeutil import DAY_US, ts_literal, utc_date, utc_midnight
from hirebook.operators.billing import priced_lines

# Free to book are owned units that are not out and not in one of these categories.
UNUSABLE = ["DAMAGED", "WORN_OUT"]


def day_number(us: Column) -> Column:
    return F.floor(us / DAY_US)


def rented_days(stock: DataFrame, lines: DataFrame, first: Column, last: Column, as_of) -> DataFrame:
    """Runs of days [lo, hi] on which an owned unit is out; no day of a unit is in two runs.

    Lines become runs of days inside the range. A run keeps only the days after the latest
    end of the unit's earlier runs; that maximum is taken in blocks of start times, so a unit
    that many lines name is spread over tasks.
    """
    spans = billing.resolve_dates(lines.select("delivery_item_id", "item_id", "placed_at", "returned_at", "returned_str").distinct(), as_of)
    placed, returned = F.unix_micros("placed"), F.unix_micros("returned")
    held = spans.filter(F.col("returned").isNull() | (returned > placed)).select(
        "item_id", "delivery_item_id", placed.alias("placed_us"), day_number(placed).alias("from_day"),
        F.coalesce(day_number(returned - 1), last).alias("to_day"))
    owned = held.join(stock, "item_id").withColumn("hi", F.least("to_day", last)) \
        .withColumn("lo", F.greatest("from_day", first, "owned_from")).filter("lo <= hi")
    before = aggregate_before(owned, "item_id", "placed_us", WEEK_US, ["placed_us", "delivery_item_id"], "hi", "max", "covered")
    return before.withColumn("lo", F.greatest("lo", F.col("covered") + 1)).filter("lo <= hi")


def availability_calendar(stock: DataFrame, lines: DataFrame, first_day: str, last_day: str, as_of) -> DataFrame:
    """Per site, sub code and day (UTC): units owned, out on rental, and free to book.

    Every change of a count is one event on its day; sums of events over the days give the
    counts, so no line is expanded by day, however long it runs.
    """
    first, last = (F.unix_date(F.to_date(F.lit(str(day)))).cast("long") for day in (first_day, last_day))
    group = ["inventory_id", "sub_code"]
    units = stock.select("item_id", *group, (~F.col("category").isin(UNUSABLE)).cast("int").alias("usable"),
                         day_number(F.unix_micros("created_at")).alias("owned_from"))
    out = rented_days(units, lines, first, last, as_of)

    def events(rows: DataFrame, day: Column, owned: int, rented: int) -> DataFrame:
        return rows.select(*group, day.alias("day"), F.lit(owned).alias("owned"), F.lit(rented).alias("rented"),
                           (F.col("usable") * (owned - rented)).alias("free"))

    zeros = stock.select(*group).distinct().select(*group, F.explode(F.sequence(first, last)).alias("day"), *[F.lit(0).alias(c) for c in ("owned", "rented", "free")])
    changes = zeros.unionByName(events(units.filter(F.col("owned_from") <= last), F.greatest("owned_from", first), 1, 0)) \
        .unionByName(events(out, F.col("lo"), 0, 1)).unionByName(events(out.filter(F.col("hi") < last), F.col("hi") + 1, 0, -1))
    per_day = changes.groupBy(*group, "day").agg(*[F.sum(c).alias(c) for c in ("owned", "rented", "free")])
    so_far = Window.partitionBy(*group).orderBy("day")
    return per_day.select(*group, F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                          *[F.sum(c).over(so_far).alias(c) for c in ("owned", "rented", "free")])


def invoice_positions(lines: DataFrame, as_of) -> DataFrame:
    """What each line owes in each month: its days that begin in the month, at the daily rent.

    Days run for 24 hours from the line's start. How many begin before a border follows from
    the border's distance to the start, so a line gives one row for each month, not each day.
    A line without a return owes its stored amount in the month it starts.
    """
    priced = priced_lines(lines, as_of)
    start = F.unix_micros("placed")
    days = F.when(F.col("returned").isNotNull(), F.col("days_so_far")).otherwise(0)
    last = F.timestamp_micros(start + F.greatest(days - 1, F.lit(0)) * DAY_US)
    months = F.sequence(F.trunc(utc_date(F.col("placed")), "month"), F.trunc(utc_date(last), "month"), F.expr("interval 1 month"))

    def begun_before(month: Column) -> Column:
        """Days of the line that begin before a month does."""
        return F.greatest(F.lit(0), F.least(F.col("days"), F.ceil((F.unix_micros(utc_midnight(month)) - start) / DAY_US)))

    by_month = priced.withColumn("days", days).withColumn("month", F.explode(months))
    rental_days = (begun_before(F.add_months("month", 1)) - begun_before(F.col("month"))).cast("long")
    amount = F.when(F.col("returned").isNotNull(), F.col("rent_amount") * rental_days).otherwise(F.col("current_amount"))
    return by_month.select("customer_id", F.date_format("month", "yyyy-MM").alias("month"), "delivery_item_id",
                           rental_days.alias("rental_days"), amount.alias("amount"))


def monthly_invoices(positions: DataFrame) -> DataFrame:
    """Each customer's bill of each month."""
    return positions.groupBy("customer_id", "month").agg(
        F.count("*").alias("lines"), F.sum("rental_days").alias("rental_days"), F.sum("amount").alias("amount"))


# Weeks that a forecast looks back on, and the weeks held out to test it, in runs of the weeks ahead.
LOOK_BACK, AHEAD, TRIALS = 26, 4, 3
# How much less each earlier week counts; 1 gives the plain mean.
DECAYS = [1.0, 0.97, 0.93, 0.88, 0.8]


def weekly_rentals(lines: DataFrame, stock: DataFrame, cutoff) -> DataFrame:
    """Per sub code, the rentals of each week before the cutoff, the latest first."""
    rentals = lines.select("delivery_item_id", "item_id", "placed_at").distinct().filter(F.col("placed_at") < ts_literal(cutoff)) \
        .join(stock.select("item_id", "sub_code"), "item_id")
    age = F.floor((F.unix_micros(ts_literal(cutoff)) - 1 - F.unix_micros("placed_at")) / WEEK_US)
    seen = rentals.select("sub_code", age.alias("age")).unionByName(stock.select("sub_code", F.lit(None).cast("long").alias("age")).distinct())
    return seen.groupBy("sub_code").agg(F.array(*[F.count(F.when(F.col("age") == i, 1)) for i in range(LOOK_BACK + TRIALS * AHEAD)]).alias("weeks"))


def weighted_mean(weeks: Column, before: int, decay: float) -> Column:
    """Mean of the look-back weeks that end ``before`` weeks before the cutoff."""
    weights = [decay ** i for i in range(LOOK_BACK)]
    terms = F.zip_with(F.slice(weeks, before + 1, LOOK_BACK), F.array(*map(F.lit, weights)), lambda n, w: n * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / sum(weights)


def held_out_errors(weekly: DataFrame) -> DataFrame:
    """How far each decay would have been off over the last weeks before the cutoff, forecast from those before them."""
    def error(decay: float, before: int) -> Column:
        expected = weighted_mean(F.col("weeks"), before, decay)
        return F.aggregate(F.slice("weeks", before - AHEAD + 1, AHEAD), F.lit(0.0), lambda total, n: total + F.abs(n - expected))

    trials = [F.struct(F.lit(d).alias("decay"), sum(error(d, AHEAD * (i + 1)) for i in range(TRIALS)).alias("error")) for d in DECAYS]
    return weekly.select(F.explode(F.array(*trials)).alias("trial")).groupBy("trial.decay").agg(F.sum("trial.error").alias("error"))


def forecast_rentals(weekly: DataFrame, decay: float) -> DataFrame:
    """Expected rentals of each sub code in each of the next weeks, beside the plain weekly mean."""
    return weekly.select("sub_code", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))).alias("week"),
                         weighted_mean(F.col("weeks"), 0, 1.0).alias("weekly_mean"), weighted_mean(F.col("weeks"), 0, decay).alias("forecast"))
