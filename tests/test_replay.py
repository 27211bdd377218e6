"""The replayed log and its audit trail against a plain replay, one request after another, of a random log."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from hirebook.plans import replay, status_updates
from hirebook.sources.sinks import Output
from hirebook.sources.tables import API_SPECS, ATTRIBUTE_DICT, RENTAL_LINES, RENTAL_ORDERS, REQUEST_LOG, STOCK_UNITS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RNG = random.Random(8)
# Invented stock: codes are shared by some units, so an update by code reaches several.
UNITS = {f"u{i}": {"item_code": f"C{i // 2}", "category": RNG.choice(["AVAILABLE", "DAMAGED"]), "status": RNG.choice([None, "RENTED"])}
         for i in range(40)}
LINES = {f"l{i}": {"order_id": f"o{i // 3}", "item_id": RNG.choice([*UNITS, "", None]), "status": RNG.choice(["COMPLETED", "COMPLETED", "RENTED", None])}
         for i in range(120)}
SPECS = {"unit": ("stock_units", "status", "item_id"), "code": ("stock_units", "status", "item_code"), "kind": ("stock_units", "category", "item_id"),
         "line": ("rental_lines", "status", "delivery_item_id"), "order": ("rental_lines", "status", "order_id")}


def random_request(seq: int) -> tuple:
    kind = RNG.random()
    if kind < 0.25:
        items = [{"item_newid": RNG.choice([*UNITS, "none"])} for _ in range(RNG.randrange(4))]
        route, body = "addOrder", {"status": RNG.choice(["INITIATED", "INITIATED", "wrong"]), "items": items + items[:1]}
    elif kind < 0.6:
        route, body = "updateOrder", {"order_id": f"o{RNG.randrange(42)}", "status": RNG.choice(["COMPLETED"] * 5 + ["DELETE", "wrong"])}
    else:
        code = RNG.choice([*SPECS, "unknown"])
        ids = {"unit": [*UNITS], "kind": [*UNITS], "code": ["C1", "C2", "C3"], "line": [*LINES], "order": ["o1", "o2", "o3", "o4"]}.get(code, ["x"])
        values = ["COMPLETED", "COMPLETED", "RENTED"] if code in ("line", "order") else ["AVAILABLE", "RENTED"]
        route, body = "genericStatusUpdate", {"code": code, "idvalue": RNG.choice(ids), "status": RNG.choice(values)}
    return seq, route, T0 + dt.timedelta(seconds=seq), json.dumps(body) if RNG.random() > 0.03 else "{"


LOG = [random_request(seq) for seq in range(1500)]


def one_by_one() -> tuple[dict, dict, dict, list]:
    units, lines = ({key: dict(row) for key, row in table.items()} for table in (UNITS, LINES))
    closes, history = {}, []

    def put(seq: int, key: str | None, column: str, value: str, order: str | None) -> None:
        if key in units and units[key][column] != value:
            history.append((key, seq, column, units[key][column], value, order))
            units[key][column] = value

    for seq, route, _, text in LOG:
        body = json.loads(text) if text != "{" else None
        if route == "updateOrder":
            mine = {k: line for k, line in lines.items() if body and line["order_id"] == body["order_id"]}
            if not body:
                closes[seq] = "decode"
            elif body["status"] == "wrong":
                closes[seq] = "invalid_action"
            elif body["status"] == "COMPLETED" and not (mine and all(line["status"] == "COMPLETED" for line in mine.values())):
                closes[seq] = "not_completed"
            else:
                closes[seq] = "ok"
                for key, line in mine.items():
                    put(seq, line["item_id"], "status", "AVAILABLE", body["order_id"])
                    if body["status"] == "DELETE":
                        del lines[key]
        elif route == "addOrder" and body and body["status"] == "INITIATED":
            for item in body["items"]:
                put(seq, item["item_newid"], "category", "RENTED", "new")
        elif route == "genericStatusUpdate" and body and body["code"] in SPECS:
            table, column, match = SPECS[body["code"]]
            for key, row in (units if table == "stock_units" else lines).items():
                if body["idvalue"] == (key if match in ("item_id", "delivery_item_id") else row[match]):
                    put(seq, key, column, body["status"], None) if table == "stock_units" else row.update(status=body["status"])
    return units, lines, closes, history


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    return {"stock_units": table(spark, STOCK_UNITS, [{"item_id": k, **row} for k, row in UNITS.items()]),
            "rental_orders": table(spark, RENTAL_ORDERS, []),
            "rental_lines": table(spark, RENTAL_LINES, [{"delivery_item_id": k, **row} for k, row in [*LINES.items(), ("l5", LINES["l5"])]])}


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame([(code, "update", json.dumps(dict(zip(("table", "key", "id"), spec)))) for code, spec in SPECS.items()], API_SPECS)


def test_replay_equals_a_plain_replay(spark, tables, specs, monkeypatch):
    monkeypatch.setattr(replay, "REQUESTS", 100)  # several blocks
    log = spark.createDataFrame(LOG, REQUEST_LOG)
    out = Output(spark, "test_replay")
    requests = replay.Requests(**{route: out.write(route, rows) for route, rows in vars(replay.judged_requests(log, specs, tables)).items()})
    replayed = replay.replay_requests(requests, tables["rental_orders"], tables["rental_lines"], tables["stock_units"],
                                      table(spark, ATTRIBUTE_DICT, []), specs)
    units, lines, closes, history = one_by_one()
    assert {r.request_seq: r.detail for r in replayed.outcomes.filter("route = 'updateOrder'").collect()} == closes
    assert {r.item_id: (r.category, r.status) for r in replayed.tables["stock_units"].collect()} == {
        k: (row["category"], row["status"]) for k, row in units.items()}
    assert {r.delivery_item_id: r.status for r in replayed.tables["rental_lines"].collect() if r.delivery_item_id in LINES} == {
        k: row["status"] for k, row in lines.items()}

    trail = replay.unit_status_history(replayed.unit_changes, tables["stock_units"]).collect()
    got = [(r.item_id, r.request_seq, r.changed_column, r.old_value, r.new_value,
            "new" if r.changed_column == "category" and r.delivery_id else r.delivery_id) for r in trail]
    assert sorted(got, key=str) == sorted(history, key=str) and len(got) > 200
    assert all(r.changed_at.replace(tzinfo=dt.timezone.utc) == T0 + dt.timedelta(seconds=r.request_seq) for r in trail)


def test_latest_update_wins_whatever_it_matches_on(spark, tables, specs):
    log = spark.createDataFrame([(seq, "genericStatusUpdate", T0, json.dumps(dict(zip(("code", "idvalue", "status"), body)))) for seq, body in enumerate([
        ("unit", "u0", "first"), ("code", "C0", "second"), ("code", "C1", "third"), ("unit", "u2", "fourth")])], REQUEST_LOG)
    judged = status_updates.judged_updates(log, specs, tables)
    updated = status_updates.update_tables(judged, specs, tables).tables["stock_units"]
    assert {r.item_id: r.status for r in updated.filter("item_id < 'u4' and length(item_id) = 2").collect() if r.item_id in ("u0", "u1", "u2", "u3")} == {
        "u0": "second", "u1": "second", "u2": "fourth", "u3": "third"}


def test_stored_units_are_not_sent_through_the_driver(spark, tables, capsys):
    stock = Output(spark, "test_replay").write("stock_units", tables["stock_units"])
    changes = spark.createDataFrame([("u0", 1, T0, "status", "new", None)],
                                    "item_id string, request_seq long, received_at timestamp, changed_column string, new_value string, delivery_id string")
    history = replay.unit_status_history(changes, stock)
    assert history.count() == 1
    capsys.readouterr()
    history.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_closes_are_judged_once_for_all_results(spark, tables, specs):
    """Without its closes, a log of closes alone has no outcome and changes no unit."""
    log = spark.createDataFrame([request for request in LOG if request[1] == "updateOrder"], REQUEST_LOG)
    kept = []

    def keep_none(name, table):
        kept.append((name, table.count()))
        return table.limit(0)

    replayed = replay.replay_requests(replay.judged_requests(log, specs, tables), tables["rental_orders"], tables["rental_lines"],
                                      tables["stock_units"], table(spark, ATTRIBUTE_DICT, []), specs, keep_none)
    assert kept == [("close_outcomes", log.count())]
    assert replayed.outcomes.isEmpty() and replayed.unit_changes.isEmpty()
    assert replayed.tables["rental_lines"].count() == tables["rental_lines"].count()
