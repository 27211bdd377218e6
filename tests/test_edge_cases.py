"""Worked cases of the rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hirebook.operators import stock as stock_ops
from hirebook.functions.codes import item_code
from hirebook.operators import accounts, catalog
from hirebook.operators.billing import order_completion
from hirebook.plans import  registry, replay
from hirebook.sources import sinks, uploads
from hirebook.sources.requests import ingest_requests
from hirebook.sources.tables import (API_SPECS, OTP_EVENTS, RENTAL_LINES, RENTAL_ORDERS, REQUEST_LOG, STOCK_UNITS,
                                     UPLOADS, scan_table)

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)


def _log(spark, rows):
    """Request log rows (seq, route, body); arrival one minute apart."""
    return spark.createDataFrame(
        [(seq, route, T0 + dt.timedelta(minutes=seq), body) for seq, route, body in rows], REQUEST_LOG)


def test_item_codes(spark):
    df = spark.createDataFrame([("Bosch", "drill", 1), ("Bosch", "drill", 2), ("x", "saw", 9999), ("x", "saw", 10000)],
                               "brand string, kind string, seq long")
    got = [r.c for r in df.select(item_code(F.col("brand"), F.col("kind"), F.lit(dt.datetime(1999, 5, 1, tzinfo=UTC)),
                                            F.col("seq")).alias("c")).collect()]
    assert got == ["BODR19990001", "BODR19990002", "XSA19999999", "XSA199910000"]


def test_order_completion_cases(spark):
    orders = spark.createDataFrame([(o, "c", None, "n", "p", "a", "INITIATED", 0, 0, 0, T0, None, None)
                                    for o in ["all", "one_null", "none", "lower"]], RENTAL_ORDERS)
    line = lambda oid, i, status: (f"{oid}{i}", oid, "u", "c", None, 1, 0, 0, [], [], None, None, T0, None, "",
                                   None, status)
    lines = spark.createDataFrame([line("all", 1, "COMPLETED"), line("all", 1, "COMPLETED"), line("all", 2, "COMPLETED"),
                                   line("one_null", 1, "COMPLETED"), line("one_null", 2, None),
                                   line("lower", 1, "completed")], RENTAL_LINES)
    got = {r.delivery_id: (r.all_completed, r.line_count) for r in order_completion(orders, lines).collect()}
    assert got == {"all": (True, 2), "one_null": (False, 2), "none": (False, 0), "lower": (False, 1)}


def test_contact_patterns(spark):
    df = spark.createDataFrame([("1", "a@b.co", "+12"), ("2", "a@b.co\n", "0123"), ("3", " a@b.co", "+1234567890123456"),
                                ("4", None, None)], "id string, email string, phone string")
    got = {r.id: (r.email_valid, r.phone_valid) for r in accounts.check_contacts(df).collect()}
    assert got == {"1": (True, True), "2": (False, False), "3": (False, False), "4": (None, None)}


def test_code_matching(spark):
    def ev(i, kind, email, otp, minutes, seconds=0):
        return (i, kind, email, otp, T0 + dt.timedelta(minutes=minutes, seconds=seconds))
    events = spark.createDataFrame([
        ev(1, "issue", "a@x", "111111", 0), ev(2, "attempt", "a@x", "111111", 4, 59),
        ev(3, "attempt", "a@x", "111111", 5), ev(4, "issue", "b@x", "222222", 0), ev(5, "issue", "b@x", "333333", 1),
        ev(6, "attempt", "b@x", "222222", 2), ev(7, "attempt", "c@x", "", 0), ev(8, "attempt", "A@X", "111111", 1),
        ev(9, "issue", "d@x", "444444", 3), ev(10, "attempt", "d@x", "444444", 3),
    ], OTP_EVENTS)
    got = {r.event_id: (r.success, r.issue_event_id) for r in accounts.match_otp(events).collect()}
    assert got == {2: (True, 1), 3: (False, None), 6: (False, 5), 7: (False, None), 8: (False, None), 10: (True, 9)}


def test_page_is_a_row_offset(spark):
    ids = spark.createDataFrame([(str(i),) for i in range(10)], "item_id string")
    got = [(r.item_id, r.position) for r in registry.paginate(ids, ["item_id"], "3", "2").collect()]
    assert got == [("2", 3), ("3", 4), ("4", 5)]
    rest = registry.paginate(ids, ["item_id"], "", "8").orderBy("position").collect()
    assert [(r.item_id, r.position) for r in rest] == [("8", 9), ("9", 10)]
    with pytest.raises(ValueError):
        registry.paginate(ids, ["item_id"], "-1", "")


def test_pages_cross_the_ranges_of_a_sorted_table(spark):
    ids = spark.range(200).select(F.col("id").alias("item_id")).repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for limit, offset in (("60", "20"), ("", "150"), ("5", "198"), ("5", "200"), ("0", "3")):
            got = sorted(tuple(r) for r in registry.paginate(ids, ["item_id"], limit, offset).collect())
            end = 200 if limit == "" else min(200, int(offset) + int(limit))
            assert got == [(i, i + 1) for i in range(int(offset), end)]
    finally:
        spark.conf.set(setting, before)
    assert registry.paginate(ids.filter("false"), ["item_id"], "5", "").count() == 0


def test_filter_values_are_literals(spark, sf001):
    stock = scan_table(spark, "stock_units", sf001)
    specs = spark.createDataFrame([("stock", "api", '{"key": "brand", "condition": "="}')], API_SPECS)
    hostile = registry.dynamic_filter(stock, specs, "stock", {"brand": "x' OR '1'='1"})
    assert hostile.count() == 0
    assert registry.dynamic_filter(stock, specs, "stock", {"other": "x"}).count() == stock.count()


def test_upload_names(spark):
    rows = [(1, T0, "a.tar.gz", b"abc"), (2, T0, "noext", b"abcd"), (3, T0, ".env", b""), (4, T0, "noext", b"z")]
    got = {r.upload_id: (r.stem, r.ext, r.saved_name, r.size)
           for r in uploads.stored_names(spark.createDataFrame(rows, UPLOADS)).collect()}
    assert got[1][:2] == ("a.tar", ".gz") and got[1][2].startswith("a.tar_") and got[1][2].endswith(".gz")
    assert got[2][:2] == ("noext", "") and got[3][:2] == ("", ".env") and got[3][3] == 0
    assert got[2][2] != got[4][2]


def test_uploads_are_written_under_their_names(spark, sf001, scratch):
    table = scan_table(spark, "uploads", sf001)
    target = os.path.join(scratch, "files")
    written = uploads.write_uploads(table, target).collect()
    assert len(written) == table.count()
    names = {r.saved_name: r.upload_id for r in uploads.stored_names(table).collect()}
    sample = table.limit(5).collect()
    for row in sample:
        name = [n for n, i in names.items() if i == row.upload_id][0]
        with open(os.path.join(target, name), "rb") as fh:
            assert fh.read() == bytes(row.content)


def test_json_export_round_trip(spark, odd, scratch):
    lines = scan_table(spark, "rental_lines", odd)
    path = os.path.join(scratch, "lines_json")
    sinks.write_json_lines(sinks.export_results_json(lines), path)
    back = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(back) == lines.count()
    stored = {r.delivery_item_id: r for r in lines.collect()}
    for obj in back:
        row = stored[obj["delivery_item_id"]]
        assert obj["rent_amount"] == row.rent_amount and obj["returned_str"] == (row.returned_str or "")
        assert ("status" in obj) == bool(row.status) and ("before_images" in obj) == bool(row.before_images)
        if row.placed_at is not None:
            parsed = dt.datetime.fromisoformat(obj["placed_at"].replace("Z", "+00:00"))
            assert parsed == row.placed_at.astimezone(UTC) if row.placed_at.tzinfo else True


def test_replay_closes_see_earlier_status_updates(spark, sf001):
    line = lambda lid, oid, status: (lid, oid, "u-" + lid, "c", None, 1, 0, 0, [], [], None, None, T0, None, "",
                                     None, status)
    lines = spark.createDataFrame([line("l1", "o1", "INITIATED")], RENTAL_LINES)
    headers = spark.createDataFrame([("o1", "c", None, "n", "p", "a", "INITIATED", 0, 0, 0, T0, None, None)],
                                    RENTAL_ORDERS)
    stock = spark.createDataFrame([("u-l1", "C", "s", "n", "t", "s", "b", "RENTED", "", "i", None, T0, 1)], STOCK_UNITS)
    specs = spark.createDataFrame([("line_status", "update",
                                    '{"table": "rental_lines", "key": "status", "id": "delivery_item_id"}')], API_SPECS)
    attributes = scan_table(spark, "attribute_dict", sf001).limit(0)
    log = _log(spark, [(1, "updateOrder", '{"order_id": "o1", "status": "COMPLETED"}'),
                       (2, "genericStatusUpdate", '{"code": "line_status", "idvalue": "l1", "status": "COMPLETED"}'),
                       (3, "updateOrder", '{"order_id": "o1", "status": "COMPLETED"}')])
    result = replay.replay_request_log(log, headers, lines, stock, attributes, specs)
    got = {r.request_seq: r.detail for r in result.outcomes.filter(F.col("route") == "updateOrder").collect()}
    assert got == {1: "not_completed", 3: "ok"}
    unit = result.tables["stock_units"].collect()[0]
    assert (unit.category, unit.status) == ("RENTED", "AVAILABLE")


def test_attribute_types_are_checked(spark, sf001):
    with pytest.raises(ValueError):
        catalog.attributes_by_type(scan_table(spark, "attribute_dict", sf001), "Brand")


def test_blocked_running_sum_equals_window(spark):
    from pyspark.sql import Window

    from hirebook.functions import prefix
    # One busy key spread over many blocks, one sparse key, and zero values.
    rows = [("busy", i, (i * 7) % 5) for i in range(60)] + [("sparse", i, 1) for i in range(0, 60, 9)]
    df = spark.createDataFrame(rows, "k string, seq long, u long")
    got = prefix.sum_before(df, "k", "seq", 7, "u", "before")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("u").over(w), F.lit(0)).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())
    got = prefix.previous_in_order(df, ["k"], "seq", 7, ["seq"], ["u"])
    want = df.withColumn("previous_u", F.lag("u").over(Window.partitionBy("k").orderBy("seq")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_attempt_between_two_codes_fails_but_stays(spark):
    """Codes at minutes 1 and 9, attempt at minute 8: no code is live, and the attempt is still judged."""
    minute = lambda m: dt.datetime(2025, 5, 1, 12, m, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame(
        [(1, "issue", "a@b.c", "111111", minute(1)), (2, "attempt", "a@b.c", "111111", minute(8)),
         (3, "issue", "a@b.c", "222222", minute(9)), (4, "attempt", "a@b.c", "222222", minute(10))],
        "event_id long, kind string, email string, otp string, ts timestamp")
    judged = {r["event_id"]: (r["success"], r["issue_event_id"]) for r in accounts.match_otp(events).collect()}
    assert judged == {2: (False, None), 4: (True, 3)}


@pytest.mark.parametrize("body, decodes", [
    ('{"order_id":"a"}', True), (' {"order_id":"a"} ', True), ('{"order_id":"a"} xyz', False), ('{"order_id":"a"}}', False),
    ('{"order_id":"a"}{"order_id":"b"}', False), ('{"order_id":"a"},{}', False), ('{},"end"', False), ("[]", False)])
def test_text_after_the_object_is_rejected(spark, body, decodes):
    log = spark.createDataFrame([(1, "updateOrder", None, body)], "request_seq long, route string, received_at timestamp, body string")
    assert ingest_requests(log).first()["decoded"] is decodes


def test_export_keeps_null_fields_that_are_always_present(spark, sf0001):
    rows = sinks.export_results_json(spark.read.parquet(os.path.join(sf0001, "rental_lines.parquet")).withColumn("inventory_id", F.lit(None).cast("string"))).collect()
    assert rows and all(json.loads(r["json"])["inventory_id"] is None for r in rows)


def test_a_long_rental_is_compared_only_where_its_unit_starts_another(spark):
    week = stock_ops.BUCKET_US
    spans = spark.createDataFrame([("u", 0, None), ("u", 50 * week, 51 * week), ("v", 0, 60 * week)], "item_id string, s long, e long")
    got = sorted((r.item_id, r.s, r.bucket) for r in stock_ops.in_start_buckets(spans).collect())
    assert got == [("u", 0, 0), ("u", 0, 50), ("u", 50 * week, 50), ("v", 0, 0)]
