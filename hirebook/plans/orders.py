"""Placing orders from the request log.

:func:`judged_orders` decodes, judges and prices every request once; everything else derives
from its rows, so a job writes them first and reads the file for each result.

Each ``addOrder`` request is decoded, validated and, when accepted, becomes one header and
one line per element of its ``items``. Lines are priced at the request's ``received_at``
inside the nested array (``transform`` and ``aggregate``), so totals need no shuffle; only
marking stock units as rented joins another table. Ids derive from ``request_seq`` and the
line position, so reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions import billing, validation
from hirebook.functions.ids import stable_id
from hirebook.functions.timeutil import whole_days
from hirebook.sources.requests import decode_requests
from hirebook.sources.tables import RENTAL_LINES, RENTAL_ORDERS

OUTCOME_COLUMNS = ["request_seq", "accepted", "reason", "delivery_id", "customer_id", "status",
                   "line_count", "generated_total", "current_total", "placed_at"]


def _resolve_line(e: Column, as_of: Column) -> Column:
    """A requested line with its resolved start and return (first of two pricing stages)."""
    source = billing.returned_source(e["returned_at"], e["returned_str"])
    return F.struct(
        e["item_newid"].alias("item_id"), e["returned_str"].alias("returned_str"), e["status"].alias("status"),
        e["condition_out"].alias("condition_out"), e["condition_in"].alias("condition_in"),
        e["rent_amount"].alias("rent_amount"), e["generated_amount"].alias("generated_amount"),
        e["current_amount"].alias("current_amount"), e["before_images"].alias("before_images"),
        e["after_images"].alias("after_images"),
        billing.resolved_placed(e["placed_at"], as_of).alias("placed_at"),
        billing.resolved_returned(e["returned_at"], e["returned_str"], as_of, source).alias("returned_at"))


def _amounts(placed: Column, returned: Column, rent: Column, generated: Column, current: Column,
             as_of: Column) -> tuple[Column, Column]:
    """Contract and accrued amounts of a resolved line (second pricing stage)."""
    has_return = returned.isNotNull()
    total = F.greatest(F.lit(1).cast("long"), whole_days(placed, returned))
    so_far = F.when(as_of > returned, total).otherwise(F.greatest(F.lit(1).cast("long"), whole_days(placed, as_of)))
    return (F.when(has_return, rent * total).otherwise(generated),
            F.when(has_return, rent * so_far).otherwise(current))


def _line_amounts(r: Column, as_of: Column) -> Column:
    gen, cur = _amounts(r["placed_at"], r["returned_at"], r["rent_amount"], r["generated_amount"],
                        r["current_amount"], as_of)
    return F.struct(gen.alias("generated_amount"), cur.alias("current_amount"))


def decoded_orders(log: DataFrame) -> DataFrame:
    """addOrder requests with ``decoded``, ``valid``, ``errors`` and the typed body."""
    rows = decode_requests(log, "addOrder")
    errors = F.when(F.col("decoded"), validation.order_errors()).otherwise(validation.undecodable_errors())
    return rows.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_orders(log: DataFrame) -> DataFrame:
    return decoded_orders(log).select("request_seq", "decoded", "valid", "errors")


def judged_orders(log: DataFrame) -> DataFrame:
    """One row per request with the acceptance verdict, its id and its priced lines."""
    rows = decoded_orders(log)
    accepted = F.col("decoded") & F.col("valid")
    zero = F.lit(0).cast("long")
    resolved = rows.withColumn(
        "_resolved", F.transform(F.col("items"), lambda e: _resolve_line(e, F.col("received_at"))))
    staged = resolved.withColumn(
        "_amounts", F.transform(F.col("_resolved"), lambda r: _line_amounts(r, F.col("received_at"))))
    return staged.select(
        "request_seq", "received_at",
        accepted.alias("accepted"),
        F.when(~F.col("decoded"), F.lit("decode")).when(~accepted, F.lit("status")).alias("reason"),
        F.when(accepted, stable_id("order", F.col("request_seq"))).alias("delivery_id"),
        "customer_id", "inventory_id", "status", "contact_name", "contact_number", "shipping_address",
        "advance_amount",
        F.when(accepted, F.col("_resolved")).alias("lines"),
        F.when(accepted, F.col("_amounts")).alias("amounts"),
    ).withColumn("line_count", F.when(F.col("accepted"), F.size("lines").cast("long"))) \
     .withColumn("generated_total", F.when(F.col("accepted"), F.aggregate(
         "amounts", zero, lambda acc, x: acc + x["generated_amount"]))) \
     .withColumn("current_total", F.when(F.col("accepted"), F.aggregate(
         "amounts", zero, lambda acc, x: acc + x["current_amount"])))


def add_orders(judged: DataFrame) -> DataFrame:
    """One outcome row per addOrder request; rejected rows carry the reason only."""
    keep = F.col("accepted")
    return judged.select(
        "request_seq", "accepted", "reason", "delivery_id",
        F.when(keep, F.col("customer_id")).alias("customer_id"),
        F.when(keep, F.col("status")).alias("status"),
        "line_count", "generated_total", "current_total",
        F.when(keep, F.col("received_at")).alias("placed_at"))


def new_headers(judged: DataFrame) -> DataFrame:
    """One header per accepted request, placed at its arrival time."""
    none = F.lit(None).cast("timestamp")
    return judged.filter("accepted").select(
        "request_seq", "delivery_id", "customer_id", "inventory_id", "status", "advance_amount",
        F.col("generated_total").alias("generated_amount"), F.col("current_total").alias("current_amount"),
        F.col("received_at").alias("placed_at"), none.alias("expiry_at"), none.alias("declined_at"),
        "contact_name", "contact_number", "shipping_address")


def new_lines(judged: DataFrame) -> DataFrame:
    """One row per line of an accepted request, inheriting the header's ids.

    Lines are exploded with their resolved times and priced as plain columns afterwards.
    Rejected requests carry no lines, so no filter on the verdict is needed: the outer
    explode derives no filter that the optimizer would push, with the whole decoding,
    down to the scan, and the empty rows are dropped above the explode.
    """
    exploded = judged.select("request_seq", "received_at", "delivery_id", "customer_id", "inventory_id",
                             F.posexplode_outer("lines").alias("line_pos", "line")) \
        .filter(F.col("line_pos").isNotNull())
    flat = exploded.select("request_seq", "received_at", "delivery_id", "customer_id", "inventory_id",
                           "line_pos", "line.*")
    gen, cur = _amounts(F.col("placed_at"), F.col("returned_at"), F.col("rent_amount"),
                        F.col("generated_amount"), F.col("current_amount"), F.col("received_at"))
    return flat.select(
        "request_seq", F.col("line_pos").cast("int").alias("line_pos"),
        stable_id("line", F.col("request_seq"), F.col("line_pos")).alias("delivery_item_id"),
        F.col("delivery_id").alias("order_id"), "item_id", "customer_id", "inventory_id",
        "rent_amount", gen.alias("generated_amount"), cur.alias("current_amount"), "placed_at",
        "returned_at", "returned_str", "status", "before_images", "after_images",
        "condition_out", "condition_in")


# What reports of new headers and lines show.
HEADER_REPORT = ["request_seq", "delivery_id", "customer_id", "inventory_id", "status", "advance_amount",
                 "generated_amount", "current_amount", "placed_at", "expiry_at", "declined_at"]
LINE_REPORT = ["request_seq", "line_pos", "delivery_item_id", "order_id", "item_id", "customer_id", "inventory_id",
               "rent_amount", "generated_amount", "current_amount", "placed_at", "returned_at", "returned_str", "status"]


def mark_rented(stock: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Set ``category = 'RENTED'`` on every unit whose id is in ``item_ids.item_id``.

    The id table is reduced to distinct keys before the join, so each unit stays one row.
    """
    keys = item_ids.select("item_id").filter(F.col("item_id").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = stock.join(keys, "item_id", "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn("category", F.when(changed, F.lit("RENTED")).otherwise(F.col("category"))) \
        .withColumn("changed", changed).drop("_hit")


def named_units(judged: DataFrame) -> DataFrame:
    """The units that accepted requests name, once for each request."""
    return judged.select("request_seq", "received_at", "delivery_id", F.explode(F.array_distinct(
        F.transform("lines", lambda line: line["item_id"]))).alias("item_id"))


def next_orders(judged: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next ``rental_orders`` and ``rental_lines`` after the judged requests."""
    headers = new_headers(judged).select(*[F.col(f.name).cast(f.dataType) for f in RENTAL_ORDERS.fields])
    added = new_lines(judged).withColumn("declined_at", F.lit(None).cast("timestamp"))
    return orders.unionByName(headers), lines.unionByName(added.select(*[
        F.col(f.name).cast(f.dataType) for f in RENTAL_LINES.fields]))
