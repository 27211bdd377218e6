"""The account history against a plain replay, one event after another, of a random log."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from hirebook.functions.contacts import EMAIL_PATTERN, PHONE_PATTERN
from hirebook.plans import account_log
from hirebook.sources.tables import ACCOUNTS, OTP_EVENTS, REQUEST_LOG

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RNG = random.Random(3)
NAMES = ["id", "firstname", "lastname", "email", "phone", "password_hash", "verification"]

# Invented people. Many events share an email and a time, so most orders of events occur.
EMAILS = [f"{who}{i}@x.example" for i in range(150) for who in "aA"] + ["", "nobody"]


def moment() -> dt.datetime:
    return START + dt.timedelta(minutes=RNG.randrange(12))


def chosen(*values):
    return RNG.choice(values)


def passes(pattern: str, text: str) -> bool:
    return re.search(pattern.replace(r"\z", r"\Z"), text) is not None


STORED = [(f"id{i}", "Old", chosen(None, "L"), RNG.choice(EMAILS), None, "h0", chosen(None, False, False, True)) for i in range(160)]
LOG = [(seq, chosen("register", "register", "patchUser", "updateOrder"), moment(), chosen('{"email": 1', json.dumps({
    "email": "a0@x.example"})) if RNG.random() < 0.05 else json.dumps({
        "email": RNG.choice(EMAILS), "firstname": chosen("", "Name", f"Name{seq}"), "lastname": chosen("", f"L{seq}"),
        "phone": chosen("+919876543210", "9876543210", "12", "x"), "password": chosen("invented1", "invented2", "invented3", "x"),
        "password_hash": chosen("", f"h{seq}")})) for seq in range(2500)]
EVENTS = [(n, chosen("issue", "attempt"), RNG.choice(EMAILS), chosen("111111", "222222"), moment()) for n in range(2500)]


def successful() -> list[tuple]:
    passed = []
    for number, kind, email, otp, ts in EVENTS:
        live = [e for e in EVENTS if kind == "attempt" and e[1] == "issue" and e[2] == email and dt.timedelta() <= ts - e[4] < dt.timedelta(minutes=5)]
        if live and max(live, key=lambda e: (e[4], e[0]))[3] == otp:
            passed.append((ts, 1, number, "check", {"email": email}))
    return passed


def one_by_one() -> tuple[list[dict], set[int]]:
    held = [dict(zip(NAMES, row), request_seq=None) for row in STORED]
    refused, requests = set(), []
    for seq, route, at, text in LOG:
        try:
            body = dict.fromkeys(["firstname", "lastname", "phone", "password", "password_hash"], "") | json.loads(text)
        except ValueError:
            body = None
        requests.append((at, 0, seq, route, body))
    for _, _, number, kind, body in sorted(requests + successful(), key=lambda e: e[:3]):
        mine = [a for a in held if body and a["email"] == body["email"]]
        if kind == "register":
            valid = body and len(body["firstname"]) >= 2 and len(body["password"]) >= 6 \
                and passes(EMAIL_PATTERN, body["email"]) and passes(PHONE_PATTERN, body["phone"])
            if valid and not any(a["verification"] for a in mine):
                held.append({**{n: body.get(n) for n in NAMES}, "id": None, "request_seq": number, "verification": False})
            else:
                refused.add(number)
        elif kind == "patchUser" and body:
            for account in mine:
                account.update({n: body[n] for n in ("firstname", "lastname", "password_hash") if body[n]})
                if passes(PHONE_PATTERN, body["phone"]):
                    account["phone"] = body["phone"]
        elif kind == "check":
            for account in mine:
                account["verification"] = True
    return held, refused


def test_history_equals_a_plain_replay(spark):
    log, events = spark.createDataFrame(LOG, REQUEST_LOG), spark.createDataFrame(EVENTS, OTP_EVENTS)
    signed_up = account_log.sign_ups(log)
    assert "password" not in signed_up.columns
    replayed = account_log.replay_accounts(signed_up, log, events, spark.createDataFrame(STORED, ACCOUNTS)).cache()
    held, refused = one_by_one()
    columns = ["request_seq", *NAMES]
    got = [tuple(row[c] for c in columns) for row in account_log.account_report(replayed).collect()]
    assert sorted(got, key=str) == sorted((tuple(a[c] for c in columns) for a in held), key=str)
    assert {r.request_seq for r in account_log.rejected_sign_ups(replayed).collect()} == refused
    made = [r.id for r in account_log.next_accounts(replayed).collect()]
    assert len(made) == len(held) == len(set(made)) and sum(r[0] is not None for r in got) > 100
