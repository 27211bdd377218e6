"""Each stream ends equal to its batch twin, including across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirebook.operators import accounts
from hirebook.plans import orders, status_updates
from hirebook.sources.requests import ingest_requests
from hirebook.sources.tables import OTP_EVENTS, scan_table
from hirebook.streaming import orders as stream_orders
from hirebook.streaming import otp as stream_otp
from hirebook.streaming import status_updates as stream_updates
from tests.compare import rows_of


def _same(a, b):
    ca, ra = rows_of(a)
    cb, rb = rows_of(b)
    assert ca == cb
    key = lambda r: tuple((v is None, str(v)) for v in r)  # order rows with NULLs
    assert sorted(ra, key=key) == sorted(rb, key=key)


def _split(source: str, sort_key: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files in key order, to feed a stream file by file."""
    table = pq.read_table(source).sort_by(sort_key)
    folder = tempfile.mkdtemp(prefix="hirebook-stream-src-")
    staged = tempfile.mkdtemp(prefix="hirebook-stream-later-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(staged, name))
        names.append(name)
    return folder, [os.path.join(staged, n) for n in names]


def _release(paths: list[str], folder: str) -> None:
    for path in paths:
        os.link(path, os.path.join(folder, os.path.basename(path)))


@pytest.fixture(scope="module")
def log_parts(sf001):
    return _split(os.path.join(sf001, "request_log.parquet"), "request_seq", 4)


def test_order_stream_survives_restart(spark, sf001, log_parts, scratch):
    folder, parts = log_parts
    _release(parts[:2], folder)
    first = stream_orders.stream_orders(spark, folder, scratch, max_files_per_trigger=1)
    assert first.outcomes.count() > 0
    _release(parts[2:], folder)
    placed = stream_orders.stream_orders(spark, folder, scratch, max_files_per_trigger=1)
    log = scan_table(spark, "request_log", sf001)
    _same(placed.outcomes, orders.add_orders(orders.judged_orders(log)))
    _same(placed.lines.select("delivery_item_id", "order_id", "item_id", "generated_amount", "current_amount"),
          orders.new_lines(orders.judged_orders(log)).select("delivery_item_id", "order_id", "item_id", "generated_amount",
                                       "current_amount"))
    # A rerun with nothing new repeats nothing.
    again = stream_orders.stream_orders(spark, folder, scratch, max_files_per_trigger=1)
    assert again.headers.count() == placed.headers.count()


def test_accrual_stream_equals_grouped_orders(spark, sf001, scratch):
    log_path = os.path.join(sf001, "request_log.parquet")
    streamed = stream_orders.stream_accruals(spark, log_path, scratch)
    grouped = orders.add_orders(orders.judged_orders(scan_table(spark, "request_log", sf001))).filter("accepted").groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("line_count").alias("lines"),
                           F.sum("generated_total").alias("generated_total"),
                           F.sum("current_total").alias("current_total"))
    _same(streamed, grouped)


def test_status_update_stream_equals_batch(spark, sf001, scratch):
    folder, parts = _split(os.path.join(sf001, "request_log.parquet"), "request_seq", 3)
    _release(parts, folder)
    specs = scan_table(spark, "api_specs", sf001)
    targets = {name: scan_table(spark, name, sf001) for name in ["stock_units", "rental_orders", "rental_lines"]}
    streamed = stream_updates.stream_status_updates(spark, folder, specs, targets, scratch, max_files_per_trigger=1)
    batch = status_updates.apply_status_updates(scan_table(spark, "request_log", sf001), specs, targets)
    _same(streamed.changes, batch)


def test_code_stream_equals_batch_with_late_rows_and_a_restart(spark, sf001, scratch):
    folder, parts = _split(os.path.join(sf001, "otp_events.parquet"), "event_id", 4)
    _release(parts[:2], folder)
    assert stream_otp.stream_otp(spark, folder, scratch, max_files_per_trigger=1).count() > 0
    _release(parts[2:], folder)
    streamed = stream_otp.stream_otp(spark, folder, scratch, max_files_per_trigger=1)
    _same(streamed, accounts.match_otp(scan_table(spark, "otp_events", sf001)))
    # Old codes leave the state: only stretches of the last three days are left.
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    last = scan_table(spark, "otp_events", sf001).agg(F.unix_micros(F.max("ts"))).first()[0]
    assert 0 < state.count() and state.agg(F.min("key.stretch")).first()[0] * accounts.CODE_TTL_US > last - 80 * 3_600_000_000


def test_late_code_changes_a_verdict(spark, scratch):
    minute = lambda m: dt.datetime(2025, 5, 1, 12, m, tzinfo=dt.timezone.utc)
    events = [(1, "issue", "a@b.c", "111111", minute(1)), (2, "attempt", "a@b.c", "222222", minute(5)), (3, "issue", "a@b.c", "222222", minute(4))]
    folder = tempfile.mkdtemp(prefix="hirebook-stream-src-")
    verdicts = []
    for i, part in enumerate((events[:2], events[2:])):
        spark.createDataFrame(part, OTP_EVENTS).coalesce(1).write.mode("append").parquet(folder)
        verdicts.append(tuple(stream_otp.stream_otp(spark, folder, scratch).first()))
    assert verdicts == [(2, "a@b.c", False, 1), (2, "a@b.c", True, 3)]


def test_many_emails_are_judged_in_reasonable_time(spark, scratch):
    """Invented events: each email gets one code and tries it a minute later. The limit is several times what is needed."""
    events = spark.range(40_000).selectExpr(
        "id as event_id", "if(id % 2 = 0, 'issue', 'attempt') as kind", "concat('made.up', id div 2, '@site.test') as email",
        "if(id % 6 = 5, '000000', '123456') as otp", "timestamp_micros(1750000000000000 + id * 1000000 + if(id % 2 = 0, 0, 60000000)) as ts")
    folder = tempfile.mkdtemp(prefix="hirebook-stream-src-")
    events.write.mode("append").parquet(folder)
    start = time.monotonic()
    streamed = stream_otp.stream_otp(spark, folder, scratch)
    assert time.monotonic() - start < 100
    _same(streamed, accounts.match_otp(events))
