"""Validation rules that add an ``errors`` column of ``{field, message}`` entries.

Rules report every failure in a fixed order; lengths are UTF-8 bytes and comparisons are
exact (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirebook.functions.contacts import email_valid, phone_valid

ERROR_TYPE = "array<struct<field:string,message:string>>"

# Closed value sets, case-sensitive.
ITEM_CATEGORIES = ["NOT_INITIATED", "RENTED", "DAMAGED", "AVAILABLE", "WORN_OUT"]
ORDER_STATUSES = ["NOT_INITIATED", "INITIATED", "DECLINED"]
CLOSE_ACTIONS = ["DELETE", "COMPLETED"]
ATTRIBUTE_TYPES = ["brand", "category", "ItemSubType", "ItemMainType"]
YES_NO = ["Yes", "No"]


def error(field: str, message: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(message).alias("message"))


def errors_of(*rules: tuple[Column, str, str]) -> Column:
    """An array of the ``{field, message}`` of every rule whose failure test is true."""
    entries = [F.when(failed, error(field, message)) for failed, field, message in rules]
    return F.array_compact(F.array(*entries)).cast(ERROR_TYPE)


def undecodable_errors() -> Column:
    return F.array(error("body", "invalid request")).cast(ERROR_TYPE)


def order_errors(c=F.col) -> Column:
    return errors_of((~c("status").isin(ORDER_STATUSES), "Status", "Enter valid status"))


def product_errors(c=F.col) -> Column:
    return errors_of(
        (c("name") == "", "name", "Name is required"),
        (c("category") == "", "category", "Category is required"),
        (c("units") <= 0, "unit", "Unit must be greater than zero"),
        (~c("category").isin(ITEM_CATEGORIES), "CATEGORY", "Give valid Category"),
        (c("description") == "", "description", "Description is required"),
    )


def product_update_errors(c=F.col) -> Column:
    return errors_of(
        (~c("clrdis").isin(YES_NO), "ClearDiscount", "Should be Valid Yes or No"),
        (~c("clrunit").isin(YES_NO), "ClearUnit", "Should be Valid Yes or No"),
        (~c("p_status").isin(YES_NO), "Clear ProductStatus", "Should be Valid Yes or No"),
        (c("pid") == "", "Product id", "Product id id null"),
    )


def address_errors(c=F.col) -> Column:
    return errors_of(
        (F.octet_length(c("pin")) != 6, "Pincode", "invalid pincode"),
        (F.octet_length(c("address1")) < 3, "Address1", "invalid address"),
        (F.octet_length(c("address2")) < 3, "Address2", "invalid address"),
        (F.octet_length(c("address3")) < 3, "Address3", "invalid address"),
        (F.octet_length(c("country")) < 2, "Country", "invalid Country"),
        (F.octet_length(c("state")) < 2, "State", "invalid State"),
    )


def account_errors(c=F.col) -> Column:
    return errors_of(
        (F.octet_length(c("firstname")) < 2, "first_name", "invalid first name"),
        (F.octet_length(c("password")) < 6, "password", "password must be greater than 6"),
    )


def account_first_failure(c=F.col) -> Column:
    """The first of: missing values, invalid email, invalid phone number; else NULL.

    ``c`` maps a field name to its column, so the rules can read a struct's fields too.
    """
    missing = ((c("firstname") == "") | (c("email") == "") | (c("password") == "")
               | (c("phone") == ""))
    return (F.when(missing, F.lit("missing values"))
            .when(~email_valid(c("email")), F.lit("invalid email"))
            .when(~phone_valid(c("phone")), F.lit("invalid phone number")))
