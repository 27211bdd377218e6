"""Planning reports against plain counts over whole tables, regular and odd."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirebook import jobs
from hirebook.functions.timeutil import to_instant
from hirebook.operators import billing, planning
from hirebook.sources.tables import Tables

DAY = dt.timedelta(days=1)
utc = lambda t: t and t.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def test_calendar_equals_a_count_of_every_day(spark, tables_dir):
    t = Tables(spark, tables_dir)
    days = [dt.date(2025, 6, 1) + i * DAY for i in range(30)]
    midnight = [dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in [*days, days[-1] + DAY]]
    held = defaultdict(set)
    for line in billing.accrue_charges(t.rental_lines, jobs.AS_OF).join(t.rental_lines.select("delivery_item_id", "item_id").distinct(), "delivery_item_id").collect():
        placed, returned = utc(line.placed), utc(line.returned)
        for day, start, end in zip(days, midnight, midnight[1:]):
            if (returned is None or returned > placed) and placed < end and (returned is None or returned > start):
                held[line.item_id].add(day)
    want = {}
    for unit in t.stock_units.collect():
        for day, end in zip(days, midnight[1:]):
            counts = want.setdefault((unit.inventory_id, unit.sub_code, day), [0, 0, 0])
            if utc(unit.created_at) < end:
                out = day in held[unit.item_id]
                counts[0] += 1
                counts[1] += out
                counts[2] += not out and unit.category not in ("DAMAGED", "WORN_OUT")
    got = {tuple(row[:3]): list(row[3:]) for row in jobs.availability_calendar(spark, tables_dir).collect()}
    assert got == want and any(rented for _, rented, _ in got.values())


def test_invoices_equal_a_count_of_every_rental_day(spark, tables_dir):
    priced = billing.priced_lines(Tables(spark, tables_dir).rental_lines, jobs.AS_OF).collect()
    want = defaultdict(lambda: [set(), 0, 0])
    for line in priced:
        placed = utc(line.placed)
        charges = [(placed + n * DAY, 1, line.rent_amount) for n in range(line.days_so_far)] if line.returned else [(placed, 0, line.current_amount)]
        for begins, n, amount in charges:
            bill = want[line.customer_id, begins.strftime("%Y-%m")]
            bill[0].add(line.delivery_item_id)
            bill[1] += n
            bill[2] += amount
    got = {tuple(row[:2]): tuple(row[2:]) for row in jobs.monthly_invoices(spark, tables_dir).collect()}
    assert got == {key: (len(lines), n, amount) for key, (lines, n, amount) in want.items()}
    totals = Counter()
    for (customer, _), (_, _, amount) in got.items():
        totals[customer] += amount
    assert dict(totals) == {r.customer_id: r.current_total for r in jobs.customer_accruals(spark, tables_dir).collect()}


@pytest.mark.parametrize("cutoff", ["2025-10-01T00:00:00Z", jobs.AS_OF, "2026-04-01T12:00:00Z"])
def test_forecast_on_the_weeks_after_the_cutoff(spark, sf001, cutoff):
    t = Tables(spark, sf001)
    weekly = planning.weekly_rentals(t.rental_lines, t.stock_units, cutoff).cache()
    best = planning.held_out_errors(weekly).orderBy("error").first().decay
    rows = planning.forecast_rentals(weekly, best).collect()
    start = to_instant(cutoff)
    rentals = t.rental_lines.select("delivery_item_id", "item_id", "placed_at").distinct().join(t.stock_units.select("item_id", "sub_code"), "item_id").collect()
    true, before = Counter(), Counter()
    for r in rentals:
        if r.placed_at:
            week = (utc(r.placed_at) - start) // (7 * DAY) + 1
            true[r.sub_code, week] += 1
            before[r.sub_code] += -26 < week <= 0
    assert len(rows) == 4 * t.stock_units.select("sub_code").distinct().count()
    assert all(abs(r.weekly_mean - before[r.sub_code] / 26) < 1e-9 and r.forecast >= 0 for r in rows)
    error = lambda column: sum(abs(r[column] - true[r.sub_code, r.week]) for r in rows)
    assert error("forecast") <= 1.25 * error("weekly_mean")
    earlier = planning.weekly_rentals(t.rental_lines.filter(F.col("placed_at") < F.lit(start)), t.stock_units, cutoff)
    assert sorted(weekly.collect()) == sorted(earlier.collect())
