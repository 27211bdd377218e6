"""Reference SQL (DuckDB dialect) for accounts, sign-ups and code checks."""

from __future__ import annotations

from hirebook.sources.requests_sql import decoded_route, stable_id_sql

EMAIL_RE2 = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE_RE2 = r"\+?[1-9][0-9]{1,14}"

CHECK_CONTACTS_SQL = f"""
SELECT id, regexp_full_match(email, '{EMAIL_RE2}') AS email_valid, regexp_full_match(phone, '{PHONE_RE2}') AS phone_valid
FROM accounts
"""

REQUEST_EMAILS_CTE = f"""
WITH emails AS (
  SELECT email FROM ({decoded_route('register')}) WHERE decoded
  UNION SELECT email FROM ({decoded_route('patchUser')}) WHERE decoded
)
"""

VERIFIED_USERS_SQL = REQUEST_EMAILS_CTE + """
SELECT id, email, firstname, lastname, phone FROM accounts
WHERE verification AND email IN (SELECT email FROM emails)
"""

USER_IDS_SQL = REQUEST_EMAILS_CTE + """
SELECT e.email, coalesce(min(a.id), '') AS id FROM emails e LEFT JOIN accounts a ON a.email = e.email
WHERE e.email IS NOT NULL GROUP BY e.email
"""

SIGNUPS_CTE = f"""
WITH s AS ({decoded_route('register')}),
v AS (
  SELECT *, list_filter([
      CASE WHEN strlen(firstname) < 2 THEN {{'field': 'first_name', 'message': 'invalid first name'}} END,
      CASE WHEN strlen(password) < 6 THEN {{'field': 'password', 'message': 'password must be greater than 6'}} END
    ], lambda x: x IS NOT NULL) AS errors,
    CASE WHEN firstname = '' OR email = '' OR password = '' OR phone = '' THEN 'missing values'
         WHEN NOT regexp_full_match(email, '{EMAIL_RE2}') THEN 'invalid email'
         WHEN NOT regexp_full_match(phone, '{PHONE_RE2}') THEN 'invalid phone number' END AS first_failure,
    email IN (SELECT email FROM accounts WHERE verification) AS taken
  FROM s
)
"""

VALIDATE_ACCOUNTS_SQL = SIGNUPS_CTE + """
SELECT request_seq, errors, first_failure, len(errors) = 0 AND first_failure IS NULL AS valid FROM v WHERE decoded
"""

NEW_USERS_SQL = SIGNUPS_CTE + """
SELECT request_seq, email, coalesce(taken, false) AS taken FROM v WHERE decoded AND email <> ''
"""

REGISTER_USERS_SQL = SIGNUPS_CTE + f"""
SELECT request_seq, email, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN {stable_id_sql('account', 'request_seq')} END AS account_id
FROM (SELECT *, CASE WHEN NOT decoded THEN 'decode' WHEN len(errors) > 0 THEN 'invalid'
                     WHEN first_failure IS NOT NULL THEN first_failure
                     WHEN coalesce(taken, false) THEN 'user already exists' END AS reason FROM v)
"""

PATCH_USERS_SQL = f"""
WITH p AS (SELECT * FROM ({decoded_route('patchUser')}) WHERE decoded),
latest AS (
  SELECT email,
    arg_max(firstname, request_seq) FILTER (WHERE firstname <> '') AS firstname,
    arg_max(lastname, request_seq) FILTER (WHERE lastname <> '') AS lastname,
    arg_max(password_hash, request_seq) FILTER (WHERE password_hash <> '') AS password_hash,
    arg_max(phone, request_seq) FILTER (WHERE phone <> '' AND regexp_full_match(phone, '{PHONE_RE2}')) AS phone
  FROM p GROUP BY email
)
SELECT a.id, a.email, coalesce(l.firstname, a.firstname) AS firstname, coalesce(l.lastname, a.lastname) AS lastname,
  coalesce(l.phone, a.phone) AS phone, coalesce(l.password_hash, a.password_hash) AS password_hash, a.verification,
  (coalesce(l.firstname, a.firstname) IS DISTINCT FROM a.firstname
   OR coalesce(l.lastname, a.lastname) IS DISTINCT FROM a.lastname
   OR coalesce(l.phone, a.phone) IS DISTINCT FROM a.phone
   OR coalesce(l.password_hash, a.password_hash) IS DISTINCT FROM a.password_hash) AS changed
FROM accounts a LEFT JOIN latest l ON l.email = a.email
"""

# Brute force: the latest issue at or before each attempt, live for under five minutes.
MATCHED_CTE = """
WITH att AS (SELECT event_id, email, otp, ts FROM otp_events WHERE kind = 'attempt'),
m AS (
  SELECT att.event_id, att.email, att.otp, att.ts, li.event_id AS issue_id, li.otp AS code
  FROM att LEFT JOIN LATERAL (
    SELECT i.event_id, i.otp, i.ts FROM otp_events i
    WHERE i.kind = 'issue' AND i.email = att.email AND i.ts <= att.ts
    ORDER BY i.ts DESC, i.event_id DESC LIMIT 1) li
  ON epoch_us(att.ts) - epoch_us(li.ts) < 300000000
), judged AS (
  SELECT event_id, email, ts, coalesce(issue_id IS NOT NULL AND otp IS NOT NULL AND otp <> '' AND otp = code, false)
    AS success, issue_id AS issue_event_id FROM m
)
"""

MATCH_OTP_SQL = MATCHED_CTE + """
SELECT event_id, email, success, issue_event_id FROM judged
"""

VERIFY_USERS_SQL = MATCHED_CTE + """
SELECT id, email, CASE WHEN ok THEN true ELSE verification END AS verification,
  ok AND verification IS DISTINCT FROM true AS changed
FROM (SELECT a.*, a.email IN (SELECT email FROM judged WHERE success) AS ok FROM accounts a)
"""

VERIFY_OTP_CODES_SQL = MATCHED_CTE + """
, per AS (
  SELECT email, CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes,
    arg_min(event_id, (ts, event_id)) FILTER (WHERE success) AS first_success_event_id,
    min(ts) FILTER (WHERE success) AS first_success_ts
  FROM judged GROUP BY email HAVING count(*) FILTER (WHERE success) > 0
)
SELECT p.email, first_success_event_id, first_success_ts, attempts, successes,
  CAST((SELECT count(*) FROM accounts a WHERE a.email = p.email) AS BIGINT) AS accounts_verified
FROM per p
"""

ACCOUNTS_SQL = {
    "check_contacts": CHECK_CONTACTS_SQL,
    "verified_users": VERIFIED_USERS_SQL,
    "user_ids": USER_IDS_SQL,
    "validate_accounts": VALIDATE_ACCOUNTS_SQL,
    "new_users": NEW_USERS_SQL,
    "register_users": REGISTER_USERS_SQL,
    "patch_users": PATCH_USERS_SQL,
    "match_otp": MATCH_OTP_SQL,
    "verify_users": VERIFY_USERS_SQL,
    "verify_otp_codes": VERIFY_OTP_CODES_SQL,
}
