"""Rebuilding the accounts table from its whole history.

Sign-ups, profile patches and successful code checks act one after another, by time. An
account never changes its email, so everything happens within an email, and only a few
moments of it matter:

* when its first account is there: at the start, or with the first valid sign-up;
* the first successful check after that. It verifies every account made so far, and no
  later sign-up is accepted, so it also decides what every account ends with;
* per column, the latest patch, which reaches the accounts made before it. An account made
  after the latest patch was not changed by an earlier one either.

So each email comes down to one row, by aggregates with map-side combining, and one join
brings it to the accounts and sign-ups. Nothing walks through an email's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions import validation
from hirebook.functions.ids import stable_id
from hirebook.operators.accounts import ACCOUNT_COLUMNS, PATCHED, match_otp, usable_patches
from hirebook.sources.requests import decode_requests

PROFILE = ["email", "firstname", "lastname", "phone", "password_hash"]


def moment(time: Column, check: bool, number: str) -> Column:
    """A place in the order of events: by time, requests before code checks, then by number."""
    return F.struct(F.unix_micros(time).alias("us"), F.lit(check).alias("check"), F.col(number).alias("number"))


def start() -> Column:
    return F.struct(F.lit(-(1 << 63)).alias("us"), F.lit(False).alias("check"), F.lit(0).cast("long").alias("number"))


def sign_ups(log: DataFrame) -> DataFrame:
    """Sign-ups with their moment, and the reason if the request itself is at fault; without passwords."""
    reason = (F.when(~F.col("decoded"), F.lit("decode"))
              .when(F.size(validation.account_errors()) > 0, F.lit("invalid"))
              .otherwise(validation.account_first_failure()))
    return decode_requests(log, "register").select(
        "request_seq", *PROFILE, moment(F.col("received_at"), False, "request_seq").alias("at"), reason.alias("reason"))


def latest_patches(log: DataFrame) -> DataFrame:
    """Per email and column, the latest usable value and its moment."""
    patches = decode_requests(log, "patchUser").filter("decoded").withColumn("at", moment(F.col("received_at"), False, "request_seq"))
    return patches.groupBy("email").agg(*[
        F.max(F.when(value.isNotNull(), F.struct("at", value.alias("value")))).alias(f"new_{c}")
        for c, value in usable_patches().items()])


def replay_accounts(signed_up: DataFrame, log: DataFrame, events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every stored account and sign-up with its final values; ``reason`` tells why a sign-up made no account.

    ``signed_up`` is what :func:`sign_ups` returns, written by jobs that need it more than once.
    """
    stored = accounts.select("id", F.lit(None).cast("long").alias("request_seq"), *PROFILE, "verification",
                             start().alias("at"), F.lit(None).cast("string").alias("reason"))
    made = signed_up.select(
        stable_id("account", F.col("request_seq")).alias("id"), "request_seq", *PROFILE,
        F.lit(False).alias("verification"), "at", "reason")
    holders = stored.unionByName(made)
    emails = holders.filter(F.col("reason").isNull()).groupBy("email").agg(
        F.min("at").alias("first_account"), F.coalesce(F.max("verification"), F.lit(False)).alias("taken"))
    passed = match_otp(events).filter("success").select("event_id", "email").join(events.select("event_id", "ts"), "event_id") \
        .select("email", moment(F.col("ts"), True, "event_id").alias("passed"))
    verified = passed.join(emails, "email").filter(F.col("passed") > F.col("first_account")) \
        .groupBy("email").agg(F.min("passed").alias("verified_at"))
    history = emails.join(verified, "email", "left").join(latest_patches(log), "email", "left")
    late = F.col("taken") | F.coalesce(F.col("verified_at") < F.col("at"), F.lit(False))
    refused = F.when(F.col("request_seq").isNotNull() & late, F.lit("user already exists"))
    return holders.join(history, "email", "left").select(
        "id", "request_seq", "email",
        *[F.when(F.col(f"new_{c}.at") > F.col("at"), F.col(f"new_{c}.value")).otherwise(F.col(c)).alias(c) for c in PATCHED],
        F.when(F.col("verified_at").isNotNull(), True).otherwise(F.col("verification")).alias("verification"),
        F.coalesce("reason", refused).alias("reason"))


def next_accounts(replayed: DataFrame) -> DataFrame:
    """The accounts table after the whole history."""
    return replayed.filter(F.col("reason").isNull()).select(*ACCOUNT_COLUMNS)


def rejected_sign_ups(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("reason").isNotNull()).select("request_seq", "email", "reason")


def account_report(replayed: DataFrame) -> DataFrame:
    """Final accounts; stored ones are named by their id, new ones by their sign-up."""
    new = F.col("request_seq").isNotNull()
    return replayed.filter(F.col("reason").isNull()).select(
        F.when(~new, F.col("id")).alias("id"), "request_seq", "email", "firstname", "lastname", "phone",
        "password_hash", "verification")
