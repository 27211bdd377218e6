"""Shape checks for emails and phone numbers (whole value, ASCII classes, no trimming)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email: local part, '@', domain, a dot and at least two letters. Phone: E.164, an optional
# '+', a non-zero digit and 1 to 14 more digits. '\z' is the very end, so a trailing
# newline fails.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
PHONE_PATTERN = r"^\+?[1-9][0-9]{1,14}\z"


def email_valid(email: Column) -> Column:
    return email.rlike(EMAIL_PATTERN)


def phone_valid(phone: Column) -> Column:
    return phone.rlike(PHONE_PATTERN)
