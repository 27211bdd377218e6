"""Billing reports against reference SQL and against the worked cases of the pricing rule."""

from __future__ import annotations

import datetime as dt

import pytest

from hirebook.operators import billing

UTC = dt.timezone.utc


def _ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


CASES = [
    # (placed_at, returned_at, returned_str, generated, current)
    (_ts(1998, 12, 22), None, "1999-01-11", 200, 100),
    (_ts(1998, 12, 1), None, "1998-12-06", 50, 50),
    (_ts(1998, 12, 1, 12), None, "1998-12-03", 10, 10),
    (_ts(1998, 12, 10), None, "1998-12-01", 10, 10),
    (_ts(1999, 2, 1), None, "1999-02-04", 30, 10),
    (_ts(1998, 12, 29), None, "1999-1-5", 40, 30),
    (_ts(1998, 12, 29), None, "", 7, 3),
    (None, None, "1999-01-08", 70, 10),
    (_ts(1998, 12, 1), _ts(1998, 12, 3), "1999-06-01", 20, 20),
    (_ts(1998, 12, 1), None, "1998-02-30", 320, 310),
    (_ts(1998, 12, 1), None, " 1998-12-06", 320, 310),
]


def test_worked_cases(spark):
    rows = [(f"l{i}", "o", "i", "c", "s", 10, 7, 3, None, None, None, None, p, r, s, None, "INITIATED")
            for i, (p, r, s, _, _) in enumerate(CASES)]
    from hirebook.sources.tables import RENTAL_LINES
    lines = spark.createDataFrame(rows, RENTAL_LINES)
    got = {r.delivery_item_id: (r.generated_amount, r.current_amount)
           for r in billing.accrue_charges(lines, "1999-01-01T00:00:00Z").collect()}
    for i, (_, _, _, gen, cur) in enumerate(CASES):
        assert got[f"l{i}"] == (gen, cur), (i, got[f"l{i}"])


def test_daily_series_equals_repricing_each_day(spark, odd):
    from hirebook.sources.tables import scan_table
    lines = scan_table(spark, "rental_lines", odd)
    series = {r.day: (r.current_total, r.generated_total)
              for r in billing.daily_accrual_series(lines, "2025-02-25", "2025-03-05").collect()}
    assert len(series) == 9
    day = dt.date(2025, 2, 25)
    while day <= dt.date(2025, 3, 5):
        as_of = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)
        totals = billing.customer_accruals(lines, as_of).agg({"current_total": "sum", "generated_total": "sum"})
        row = totals.collect()[0]
        assert series[day] == (row["sum(current_total)"], row["sum(generated_total)"]), day
        day += dt.timedelta(days=1)
