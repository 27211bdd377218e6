"""Serial codes of stock units.

A code is the first two characters of the upper-cased brand, the first two of the
upper-cased main type (shorter values are not padded), the four-digit UTC year, and the
sequence written with at least four digits (longer sequences keep every digit).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirebook.functions.timeutil import utc_year


def item_code(brand: Column, main_type: Column, at: Column, sequence: Column) -> Column:
    return F.format_string("%s%s%04d%04d", F.substring(F.upper(brand), 1, 2),
                           F.substring(F.upper(main_type), 1, 2), utc_year(at), sequence)


def code_tail_number(code: Column) -> Column:
    """The last four characters of a code as a number when all four are digits, else NULL."""
    tail = F.substring(code, -4, 4)
    return F.when((F.char_length(code) >= 4) & tail.rlike(r"^[0-9]{4}\z"), tail.cast("long"))


def unit_sequence(item_seq: Column, code: Column) -> Column:
    """A unit's sequence: ``item_seq`` when stored, else the numeric tail of its code."""
    return F.coalesce(item_seq, code_tail_number(code))
