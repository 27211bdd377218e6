"""Rebuilding every table by applying the whole request log in arrival order.

Routes interact only through a few columns, so no step walks the log:

* a close counts its order's completed lines as of its own arrival: the stored count and the
  sum of what earlier status updates changed;
* each writer of a unit's cells (orders renting units, closes releasing them, status updates)
  gives rows of one change log, and the latest row of a cell is its final value;
* other updated cells take their latest update; deleted orders lose their lines.

The change log also gives the audit trail of stock units: a change is a row whose value
differs from the row before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.functions.prefix import REQUESTS, previous_in_order, sum_before
from hirebook.plans import closing, orders, products, status_updates
from hirebook.plans.status_updates import Targets


@dataclass
class Requests:
    """The log's requests, each decoded and judged by the rules of its route."""

    orders: DataFrame
    closes: DataFrame
    products: DataFrame
    updates: DataFrame


def judged_requests(log: DataFrame, specs: DataFrame, tables: dict[str, DataFrame]) -> Requests:
    return Requests(orders.judged_orders(log), closing.close_requests(log), products.decoded_products(log),
                    status_updates.judged_updates(log, specs, tables))


def updates_by_row(updates: DataFrame, table_name: str, table: DataFrame, key: str, targets: Targets) -> DataFrame:
    """Accepted updates of a table's cells, with the ``key`` of each row they set."""
    accepted = updates.filter(F.col("reason").isNull() & (F.col("target_table") == table_name))
    found = accepted.filter(F.col("match_column") == key).withColumn(key, F.col("id_value"))
    for match in sorted({m for t, _, m in targets if t == table_name and m != key}):
        rows = table.select(key, F.col(match).alias("id_value")).distinct().hint("merge")
        found = found.unionByName(accepted.filter(F.col("match_column") == match).join(rows, "id_value").select(found.columns))
    return found.select(key, "request_seq", "received_at", F.col("target_column").alias("changed_column"), "new_value")


def completed_since(closes: DataFrame, lines: DataFrame, updates: DataFrame, targets: Targets) -> DataFrame:
    """Close requests with ``newly_completed``: completed lines of the order, less those stored as completed."""
    line_rows = lines.select("order_id", "delivery_item_id", F.col("status").eqNullSafe("COMPLETED").alias("stored")) \
        .dropDuplicates(["order_id", "delivery_item_id"])
    changes = updates_by_row(updates, "rental_lines", lines, "delivery_item_id", targets) \
        .filter(F.col("changed_column") == "status").join(line_rows, "delivery_item_id") \
        .withColumn("done", F.col("new_value").eqNullSafe("COMPLETED"))
    steps = previous_in_order(changes, ["order_id", "delivery_item_id"], "request_seq", REQUESTS, ["request_seq"], ["done"])
    step = F.col("done").cast("int") - F.coalesce("previous_done", "stored").cast("int")
    steps = steps.select("order_id", "request_seq", step.alias("step"), F.lit(None).cast("boolean").alias("decoded"))
    known = closes.filter(F.col("order_id").isNotNull())
    timeline = known.select("order_id", "request_seq", F.lit(0).alias("step"), "decoded").unionByName(steps.filter("step != 0"))
    summed = sum_before(timeline, "order_id", "request_seq", REQUESTS, "step", "newly_completed").filter(F.col("decoded").isNotNull())
    return closes.join(summed.select("request_seq", "newly_completed"), "request_seq", "left")


def unit_changes(requests: Requests, closes: DataFrame, lines: DataFrame, stock: DataFrame, targets: Targets) -> DataFrame:
    """Every value that a request gives a cell of a stock unit, changed or not."""
    rented = orders.named_units(requests.orders).select(
        "item_id", "request_seq", "received_at", F.lit("category").alias("changed_column"), F.lit("RENTED").alias("new_value"), "delivery_id")
    # A close that finds no lines, such as a second DELETE, releases nothing.
    released = closes.filter("lines_released > 0").join(lines.select("order_id", "item_id").distinct(), "order_id").select(
        "item_id", "request_seq", "received_at", F.lit("status").alias("changed_column"), F.lit("AVAILABLE").alias("new_value"),
        F.col("order_id").alias("delivery_id"))
    updated = updates_by_row(requests.updates, "stock_units", stock, "item_id", targets).withColumn("delivery_id", F.lit(None).cast("string"))
    return rented.unionByName(released).unionByName(updated)


def with_latest(table: DataFrame, key: str, changes: DataFrame, columns: list[str]) -> DataFrame:
    """A table whose cells hold the value of their latest change."""
    last = changes.groupBy(F.col(key).alias("_key")).agg(*[
        F.max(F.when(F.col("changed_column") == c, F.struct("request_seq", "new_value"))).alias(f"_{c}") for c in columns])
    return table.join(last, F.col(key) == F.col("_key"), "left").select(*[
        (F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.new_value").cast(table.schema[c].dataType)).otherwise(F.col(c))
         if c in columns else F.col(c)).alias(c) for c in table.columns])


def unit_status_history(changes: DataFrame, stock: DataFrame) -> DataFrame:
    """Every change of a stored unit's category or status to a different value, in ``request_seq`` order.

    ``changes`` is what :func:`unit_changes` returns. A unit that most requests name is spread
    over blocks of the log. Stored units are joined by sorting: their file is so well packed that
    Spark would take them for a small table and send all of them through the driver.
    """
    cells = stock.select("item_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("changed_column"), F.col(c).alias("stored")) for c in ("category", "status")])).alias("cell")) \
        .select("item_id", "cell.*").hint("merge")
    known = changes.join(cells, ["item_id", "changed_column"]).withColumn("earlier", F.lit(True))
    steps = previous_in_order(known, ["item_id", "changed_column"], "request_seq", REQUESTS, ["request_seq"], ["new_value", "earlier"])
    old = F.when(F.col("previous_earlier"), F.col("previous_new_value")).otherwise(F.col("stored"))
    return steps.filter(~old.eqNullSafe(F.col("new_value"))).select(
        "item_id", "request_seq", "changed_column", old.alias("old_value"), "new_value",
        F.col("received_at").alias("changed_at"), "delivery_id")


@dataclass
class Replayed:
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    unit_changes: DataFrame


def replay_requests(requests: Requests, headers: DataFrame, lines: DataFrame, stock: DataFrame, attributes: DataFrame,
                    specs: DataFrame, keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> Replayed:
    """Outcomes, next tables and the change log of stock units after all requests.

    ``keep`` may store a table that several results need, under a name, and return the stored one.
    """
    targets = status_updates.update_targets(specs)
    stock_next = products.append_items(stock, products.add_products(requests.products, stock))
    headers_next, lines_next = orders.next_orders(requests.orders, headers, lines)
    counted = completed_since(requests.closes, lines_next, requests.updates, targets)
    closes = keep("close_outcomes", closing.judge_closes(counted, closing.line_summary(lines_next).hint("merge")))
    deleted = closes.filter((F.col("outcome") == "ok") & (F.col("action") == "DELETE")).select("order_id").distinct()
    changes = unit_changes(requests, closes, lines_next, stock_next, targets)

    def updated(name: str, key: str, table: DataFrame) -> DataFrame:
        columns = sorted({c for t, c, _ in targets if t == name and c in table.columns})
        return with_latest(table, key, updates_by_row(requests.updates, name, table, key, targets), columns) if columns else table

    unit_columns = sorted({"category", "status"} | {c for t, c, _ in targets if t == "stock_units" and c in stock.columns})
    tables = {
        "rental_orders": updated("rental_orders", "delivery_id", headers_next),
        "rental_lines": updated("rental_lines", "delivery_item_id", lines_next.join(deleted, "order_id", "left_anti").select(lines.columns)),
        "stock_units": with_latest(stock_next, "item_id", changes, unit_columns),
        "attribute_dict": attributes.unionByName(products.new_attributes(requests.products, attributes))}

    def outcome(judged: DataFrame, route: str, detail) -> DataFrame:
        return judged.select("request_seq", F.lit(route).alias("route"), (detail == "ok").alias("accepted"), detail.alias("detail"))

    outcomes = outcome(requests.orders, "addOrder", F.coalesce("reason", F.lit("ok"))) \
        .unionByName(outcome(closes, "updateOrder", F.col("outcome"))) \
        .unionByName(outcome(requests.products, "addProduct", F.when(~F.col("decoded"), "decode").when(~F.col("valid"), "invalid").otherwise("ok"))) \
        .unionByName(outcome(requests.updates, "genericStatusUpdate", F.coalesce("reason", F.lit("ok"))))
    return Replayed(outcomes, tables, changes)


def replay_request_log(log: DataFrame, headers: DataFrame, lines: DataFrame, stock: DataFrame,
                       attributes: DataFrame, specs: DataFrame) -> Replayed:
    """:func:`replay_requests` straight from a log; nothing runs until a result is used."""
    tables = {"stock_units": stock, "rental_orders": headers, "rental_lines": lines}
    return replay_requests(judged_requests(log, specs, tables), headers, lines, stock, attributes, specs)
