"""Customer messages for placed and closed orders, written to an outbox; nothing is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.functions import billing
from hirebook.plans import closing, orders

# Message wording: subject per kind, and the body templates.
SUBJECTS = {
    "order_placed": "Order Confirmation",
    "vendor_cancelled": "Vendor has Cancelled your order",
    "item_returned": "Order item returned",
}
PLACED_BODY = "Your order has been placed successfully!\nOrder UUID: %s\nAmount: RS%d.00"
CLOSED_BODY = "Your order %s has been placed for returning!\nunits: %d\nAmount: RS%d.00"


def render_notifications(log: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One message per accepted order and per successful close.

    A close's amount is its order's accrued total as of the close request's arrival: the
    order's distinct stored lines priced at that time.
    """
    placed = orders.add_orders(orders.judged_orders(log)).filter("accepted").select(
        "request_seq", F.lit("order_placed").alias("kind"), F.col("delivery_id").alias("order_id"),
        F.lit(SUBJECTS["order_placed"]).alias("subject"),
        F.format_string(PLACED_BODY, F.col("delivery_id"), F.col("generated_total")).alias("body"))
    closes = closing.judge_closes(closing.close_requests(log), closing.line_summary(lines)).filter(F.col("outcome") == "ok")
    known_lines = lines.join(headers.select(F.col("delivery_id").alias("order_id")), "order_id", "left_semi") \
        .dropDuplicates(["order_id", "delivery_item_id"])
    per_close = billing.price(closes.join(known_lines, "order_id", "left"), F.col("received_at"))
    priced = per_close.groupBy("request_seq", "order_id", "action", "lines_released").agg(
        F.sum(F.when(F.col("delivery_item_id").isNotNull(), F.col("current_amount"))).alias("amount"))
    kind = F.when(F.col("action") == "DELETE", F.lit("vendor_cancelled")).otherwise(F.lit("item_returned"))
    closed = priced.select(
        "request_seq", kind.alias("kind"), "order_id",
        F.when(F.col("action") == "DELETE", F.lit(SUBJECTS["vendor_cancelled"]))
         .otherwise(F.lit(SUBJECTS["item_returned"])).alias("subject"),
        F.format_string(CLOSED_BODY, F.col("order_id"), F.col("lines_released"),
                        F.coalesce("amount", F.lit(0).cast("long"))).alias("body"))
    return placed.unionByName(closed)
