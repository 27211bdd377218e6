"""Accounts: contact checks, lookups, sign-ups, profile patches and code verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions import validation
from hirebook.functions.contacts import email_valid, phone_valid
from hirebook.functions.ids import stable_id
from hirebook.functions.timeutil import MINUTE_US
from hirebook.sources.requests import decode_requests

ACCOUNT_COLUMNS = ["id", "firstname", "lastname", "email", "phone", "password_hash", "verification"]

# A code is live for strictly less than this long after it is issued.
CODE_TTL_US = 5 * MINUTE_US


def check_contacts(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", email_valid(F.col("email")).alias("email_valid"),
                           phone_valid(F.col("phone")).alias("phone_valid"))


def _emails(emails: DataFrame) -> DataFrame:
    return emails.select(F.col(emails.columns[0]).alias("email")).filter(F.col("email").isNotNull()).distinct()


def verified_users(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """Verified accounts holding one of the emails; the password hash is never output."""
    verified = accounts.filter(F.col("verification").eqNullSafe(True))
    return verified.join(_emails(emails), "email", "left_semi").select("id", "email", "firstname", "lastname", "phone")


def user_ids(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """The smallest account id per given email, verified or not; '' when none."""
    ids = accounts.groupBy("email").agg(F.min("id").alias("id"))
    return _emails(emails).join(ids, "email", "left").select("email", F.coalesce("id", F.lit("")).alias("id"))


def _verified_emails(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("verification").eqNullSafe(True)).select("email").distinct() \
        .withColumn("taken", F.lit(True))


def decoded_signups(log: DataFrame) -> DataFrame:
    return decode_requests(log, "register")


def validate_accounts(log: DataFrame) -> DataFrame:
    rows = decoded_signups(log).filter("decoded")
    errors = validation.account_errors()
    first = validation.account_first_failure()
    return rows.select("request_seq", errors.alias("errors"), first.alias("first_failure")) \
        .withColumn("valid", (F.size("errors") == 0) & F.col("first_failure").isNull())


def new_users(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """For sign-ups with an email, whether a verified account already holds it."""
    rows = decoded_signups(log).filter(F.col("decoded") & (F.col("email") != ""))
    joined = rows.join(_verified_emails(accounts), "email", "left")
    return joined.select("request_seq", "email", F.coalesce("taken", F.lit(False)).alias("taken"))


def register_users(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """One verdict per sign-up; accepted ones get a new unverified account id."""
    rows = decoded_signups(log)
    joined = rows.join(_verified_emails(accounts), "email", "left")
    reason = (F.when(~F.col("decoded"), F.lit("decode"))
              .when(F.size(validation.account_errors()) > 0, F.lit("invalid"))
              .when(validation.account_first_failure().isNotNull(), validation.account_first_failure())
              .when(F.coalesce("taken", F.lit(False)), F.lit("user already exists")))
    return joined.select(
        "request_seq", "email", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), stable_id("account", F.col("request_seq"))).alias("account_id"))


def registered_accounts(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows to append to accounts: one unverified account per accepted sign-up."""
    verdicts = register_users(log, accounts).filter("accepted").select("request_seq", "account_id")
    return decoded_signups(log).join(verdicts, "request_seq").select(
        F.col("account_id").alias("id"), "firstname", "lastname", "email", "phone", "password_hash",
        F.lit(False).alias("verification"))


PATCHED = ["firstname", "lastname", "password_hash", "phone"]


def usable_patches() -> dict[str, Column]:
    """For each column of a decoded patch, its value where it may overwrite an account's, else NULL."""
    usable = {c: F.col(c) != "" for c in PATCHED}
    usable["phone"] = usable["phone"] & phone_valid(F.col("phone"))
    return {c: F.when(usable[c], F.col(c)) for c in PATCHED}


def patch_users(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply profile patches by email; per column the latest non-empty value wins.

    Patches are reduced to one row per email first (partial aggregation), then joined.
    """
    patches = decode_requests(log, "patchUser").filter("decoded")
    latest = patches.groupBy("email").agg(*[
        F.max_by(value, F.when(value.isNotNull(), F.col("request_seq"))).alias(f"_new_{c}")
        for c, value in usable_patches().items()])
    joined = accounts.join(latest, "email", "left")
    out = joined.select(
        "id", "email",
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in PATCHED],
        "verification", *[F.col(c).alias(f"_old_{c}") for c in PATCHED])
    changed = F.lit(False)
    for c in PATCHED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return out.select("id", "email", "firstname", "lastname", "phone", "password_hash", "verification",
                      changed.alias("changed"))


def match_otp(events: DataFrame) -> DataFrame:
    """Judge every code attempt against the live code of its email.

    The code in force is the latest issue at or before the attempt (issues first on equal
    times); it is live for less than five minutes. Only issues in the five minutes before an
    attempt can be in force, so issues and attempts meet on (email, five-minute bucket),
    with each attempt looking at its bucket and the one before: an as-of join whose
    candidates are bounded by the codes issued in those minutes, never all pairs of an
    email's events.
    """
    issues = events.filter(F.col("kind") == "issue").select(
        "email", F.col("event_id").alias("issue_event_id"), F.col("otp").alias("code"),
        F.unix_micros("ts").alias("issue_us"))
    issues = issues.withColumn("bucket", F.floor(F.col("issue_us") / CODE_TTL_US))
    attempts = events.filter(F.col("kind") == "attempt").select(
        "event_id", "email", "otp", F.unix_micros("ts").alias("attempt_us"))
    probes = attempts.withColumn("bucket", F.explode(F.array(
        F.floor(F.col("attempt_us") / CODE_TTL_US), F.floor(F.col("attempt_us") / CODE_TTL_US) - 1)))
    candidates = probes.join(issues, ["email", "bucket"], "left")
    # Tested inside the aggregate, so an attempt whose candidates are all out of date stays and fails.
    in_force = (F.col("issue_us") <= F.col("attempt_us")) & (F.col("attempt_us") - F.col("issue_us") < CODE_TTL_US)
    live = candidates.groupBy("event_id").agg(
        F.first("email").alias("email"), F.first("otp").alias("otp"),
        F.max_by(F.struct("issue_event_id", "code"), F.when(in_force, F.struct("issue_us", "issue_event_id"))).alias("issue"))
    issue_id = F.col("issue.issue_event_id")
    success = (issue_id.isNotNull() & F.col("otp").isNotNull() & (F.col("otp") != "")
               & (F.col("otp") == F.col("issue.code")))
    return live.select("event_id", "email", F.coalesce(success, F.lit(False)).alias("success"),
                       issue_id.alias("issue_event_id"))


def verify_users(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Set verification on every account whose email passed a code check."""
    passed = match_otp(events).filter("success").select("email").distinct().withColumn("_ok", F.lit(True))
    joined = accounts.join(passed, "email", "left")
    hit = F.coalesce(F.col("_ok"), F.lit(False))
    return joined.select(
        "id", "email", F.when(hit, F.lit(True)).otherwise(F.col("verification")).alias("verification"),
        (hit & ~F.col("verification").eqNullSafe(True)).alias("changed"))


def verified_accounts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """The next accounts table after code checks."""
    flags = verify_users(accounts, events).select("id", F.col("verification").alias("_v"))
    return accounts.join(flags, "id", "left").withColumn(
        "verification", F.coalesce("_v", F.col("verification"))).select(*ACCOUNT_COLUMNS)


def verify_otp_codes(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per email with a successful attempt: first success, counts and accounts verified."""
    judged = match_otp(events).join(events.select("event_id", "ts"), "event_id")
    per_email = judged.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("success"), F.lit(1))).alias("successes"),
        F.min_by(F.struct("event_id", "ts"), F.when(F.col("success"), F.struct("ts", "event_id"))).alias("first"))
    passed = per_email.filter(F.col("successes") > 0)
    holders = accounts.groupBy("email").agg(F.count(F.lit(1)).alias("accounts_verified"))
    return passed.join(holders, "email", "left").select(
        "email", F.col("first.event_id").alias("first_success_event_id"),
        F.col("first.ts").alias("first_success_ts"), "attempts", "successes",
        F.coalesce("accounts_verified", F.lit(0)).cast("long").alias("accounts_verified"))
