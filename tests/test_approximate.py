"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirebook import jobs
from hirebook.functions.timeutil import utc_month
from hirebook.operators.billing import priced_lines
from hirebook.sources.tables import scan_table


def test_distinct_renters_within_five_percent(spark, sf001):
    got = {(r.inventory_id, r.month): (r.orders, r.renters) for r in jobs.approx_distinct_renters(spark, sf001).collect()}
    orders = scan_table(spark, "rental_orders", sf001).withColumn("month", utc_month(F.col("placed_at")))
    exact = orders.groupBy("inventory_id", "month").agg(F.count(F.lit(1)).alias("n"),
                                                        F.countDistinct("customer_id").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, renters = got[(r.inventory_id, r.month)]
        assert n == r.n and abs(renters - r.d) <= 0.05 * r.d


def test_duration_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.sub_code: r for r in jobs.rental_duration_quantiles(spark, sf001).collect()}
    lines = priced_lines(scan_table(spark, "rental_lines", sf001), jobs.AS_OF).filter(F.col("returned").isNotNull())
    units = scan_table(spark, "stock_units", sf001).select("item_id", "sub_code")
    values = lines.join(units, "item_id").groupBy("sub_code").agg(F.sort_array(F.collect_list("days_total")).alias("v"))
    for row in values.collect():
        v, n = row.v, len(row.v)
        report = got[row.sub_code]
        assert report.lines == n
        for q, value in ((0.5, report.p50), (0.9, report.p90), (0.99, report.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(1.0, 0.01 * n), (row.sub_code, q)
