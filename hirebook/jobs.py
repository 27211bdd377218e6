"""Ready-to-run jobs: each reads the tables under one folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``; parameters that a report needs (an
as-of time, a date range, a stored-query name) take the documented defaults below, and
the underlying operators accept any other value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hirebook.functions.validation import CLOSE_ACTIONS
from hirebook.operators import accounts, billing, catalog, orders as order_ops, planning, request_log, stock
from hirebook.plans import account_log, closing, notifications, orders, products, registry, replay, status_updates
from hirebook.sources import requests, sinks, uploads
from hirebook.session import apply_defaults
from hirebook.sources.tables import Tables
from hirebook.streaming import closing as stream_closing, ingest as stream_ingest
from hirebook.streaming import orders as stream_order_jobs, otp as stream_otp_jobs
from hirebook.streaming import status_updates as stream_updates

# Default parameters of the ready-to-run jobs.
AS_OF = "2026-01-01T00:00:00+00:00"
SERIES_FIRST_DAY = "2025-06-01"
SERIES_LAST_DAY = "2025-06-30"
TOP_K = 10
LATE_THRESHOLD_US = 600_000_000
UTILIZATION_WINDOW = ("2025-01-01T00:00:00+00:00", "2026-07-01T00:00:00+00:00")
LISTING_BASE_URL = "https://rentals.example/products/"
ATTRIBUTE_TYPE = "brand"
STOCK_API = "stock"
STOCK_FILTERS = {"brand": "Pelloq", "item_code": "%25%", "category": "DAMAGED"}
PAGE_LIMIT, PAGE_OFFSET = "50", "100"
LATEST_SUB_CODE = "diesel_gen_10kva"
LINE_JOINS = [
    {"table": "rental_orders", "left": "order_id", "right": "delivery_id", "how": "inner"},
    {"table": "stock_units", "left": "item_id", "right": "item_id", "how": "left"},
]
LINE_PREDICATES = [("rental_orders.status", "=", "INITIATED"), ("rental_lines.rent_amount", ">", "0")]
LINE_COLUMNS = [
    ("rental_lines.delivery_item_id", "delivery_item_id"), ("rental_lines.order_id", "order_id"),
    ("rental_lines.item_id", "item_id"), ("rental_lines.customer_id", "customer_id"),
    ("rental_orders.status", "order_status"), ("stock_units.brand", "brand"),
    ("rental_lines.status", "line_status"),
]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, tables_dir)


# Billing --------------------------------------------------------------------------------

def accrue_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.accrue_charges(_t(spark, tables_dir).rental_lines, AS_OF)


def resolve_rental_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.resolve_rental_dates(_t(spark, tables_dir).rental_lines, AS_OF)


def contract_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.contract_amount(_t(spark, tables_dir).rental_lines, AS_OF)


def accrued_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.accrued_amount(_t(spark, tables_dir).rental_lines, AS_OF)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return billing.order_totals(t.rental_orders, t.rental_lines, AS_OF)


def order_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return billing.order_completion(t.rental_orders, t.rental_lines)


def customer_accruals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.customer_accruals(_t(spark, tables_dir).rental_lines, AS_OF)


def monthly_revenue_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.monthly_revenue_by_site(_t(spark, tables_dir).rental_lines, AS_OF)


def overdue_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.overdue_rentals(_t(spark, tables_dir).rental_lines, AS_OF)


def top_customers_by_accrual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.top_customers_by_accrual(_t(spark, tables_dir).rental_lines, AS_OF, TOP_K)


def open_orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return billing.open_orders_snapshot(t.rental_orders, t.rental_lines, AS_OF)


def daily_accrual_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.daily_accrual_series(_t(spark, tables_dir).rental_lines, SERIES_FIRST_DAY, SERIES_LAST_DAY)


def monthly_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's bill by month; writes its positions."""
    positions = planning.invoice_positions(_t(spark, tables_dir).rental_lines, AS_OF)
    return planning.monthly_invoices(sinks.Output(spark, "monthly_invoices").write("positions", positions))


# Planning -------------------------------------------------------------------------------

def availability_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return planning.availability_calendar(t.stock_units, t.rental_lines, SERIES_FIRST_DAY, SERIES_LAST_DAY, AS_OF)


def forecast_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals expected in the four weeks after the as-of time, by the weighting that did best on held-out weeks."""
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "forecast_rentals")
    weekly = out.write("weekly_rentals", planning.weekly_rentals(t.rental_lines, t.stock_units, AS_OF))
    errors = out.write("held_out_errors", planning.held_out_errors(weekly))
    best = errors.orderBy("error", F.desc("decay")).first()
    return planning.forecast_rentals(weekly, best.decay if best else 1.0)


# Orders ---------------------------------------------------------------------------------

def add_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and totals of every order request; writes new headers and lines, rejects and the next stock."""
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "add_orders")
    judged = out.write("judged_requests", orders.judged_orders(t.request_log))
    out.write("rejects", orders.add_orders(judged).filter("not accepted"))
    out.write("rental_orders_added", orders.new_headers(judged))
    out.write("rental_lines_added", orders.new_lines(judged))
    out.write("stock_units", orders.mark_rented(t.stock_units, orders.named_units(judged)).drop("changed"))
    return orders.add_orders(judged)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.validate_orders(_t(spark, tables_dir).request_log)


def append_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = orders.judged_orders(_t(spark, tables_dir).request_log)
    added = sinks.Output(spark, "append_order_headers").write("rental_orders_added", orders.new_headers(judged))
    return added.select(orders.HEADER_REPORT)


def append_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = orders.judged_orders(_t(spark, tables_dir).request_log)
    added = sinks.Output(spark, "append_order_lines").write("rental_lines_added", orders.new_lines(judged))
    return added.select(orders.LINE_REPORT)


def mark_items_rented(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    marked = orders.mark_rented(t.stock_units, orders.named_units(orders.judged_orders(t.request_log)))
    marked = sinks.Output(spark, "mark_items_rented").write("stock_units", marked)
    return marked.select("item_id", "item_code", "category", "status", "changed")


def _close_targets(t: Tables, actions: list[str]) -> DataFrame:
    """Order ids named by decodable close requests with one of the given actions."""
    closes = closing.close_requests(t.request_log)
    return closes.filter(F.col("decoded") & F.col("action").isin(actions)).select("order_id")


def close_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "close_orders")
    outcomes = out.write("outcomes", closing.close_orders(t.request_log, t.rental_lines))
    closed = closing.close_all(outcomes, t.rental_lines, t.stock_units)
    out.write("rental_lines", closed.lines)
    out.write("stock_units", closed.stock_units)
    return outcomes


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    ids = closing.close_requests(t.request_log).filter("decoded").select("order_id")
    return order_ops.order_lines(t.rental_lines, ids)


def delete_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    left = order_ops.delete_order_lines(t.rental_lines, _close_targets(t, ["DELETE"]))
    sinks.store(spark, "delete_order_lines", {"rental_lines": left})
    return left.select("delivery_item_id", "order_id", "item_id", "status")


def release_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    released = order_ops.release_items(t.stock_units, t.rental_lines, _close_targets(t, CLOSE_ACTIONS))
    sinks.store(spark, "release_items", {"stock_units": released.drop("changed")})
    return released.select("item_id", "category", "status", "changed")


def approx_distinct_renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.approx_distinct_renters(_t(spark, tables_dir).rental_orders)


# Stock and catalogue --------------------------------------------------------------------

def add_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units made from product requests; writes them, new attributes and rejects."""
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "add_products")
    decoded = out.write("judged_requests", products.decoded_products(t.request_log))
    out.write("rejects", products.rejected_products(decoded))
    out.write("attribute_dict_added", products.new_attributes(decoded, t.attribute_dict))
    return out.write("stock_units_added", products.add_products(decoded, t.stock_units))


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.validate_products(_t(spark, tables_dir).request_log)


def register_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "register_attributes")
    missing = out.write("missing_attributes", products.register_attributes(products.decoded_products(t.request_log), t.attribute_dict))
    out.write("attribute_dict_added", products.attribute_rows(missing))
    return missing


def attribute_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.attribute_exists(products.decoded_products(t.request_log), t.attribute_dict)


def latest_item_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.latest_item_sequence(_t(spark, tables_dir).stock_units)


def allocate_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.allocate_item_codes(products.decoded_products(t.request_log), t.stock_units)


def format_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.format_item_codes(_t(spark, tables_dir).stock_units)


def append_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    made = products.add_products(products.decoded_products(t.request_log), t.stock_units)
    stocked = sinks.Output(spark, "append_items").write("stock_units", products.append_items(t.stock_units, made))
    return stocked.select("item_id", "item_code", "sub_code", "created_at", "item_seq", "status")


def attributes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.attributes_by_type(_t(spark, tables_dir).attribute_dict, ATTRIBUTE_TYPE)


def attribute_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.attribute_name_variants(_t(spark, tables_dir).attribute_dict)


def product_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.product_listing(t.catalog_products, t.merchants, LISTING_BASE_URL)


def validate_product_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.validate_product_updates(_t(spark, tables_dir).request_log)


def fleet_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.fleet_status_summary(_t(spark, tables_dir).stock_units)


def duplicate_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.duplicate_item_codes(_t(spark, tables_dir).stock_units)


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.stock_reconciliation(t.stock_units, t.rental_lines, AS_OF)


def item_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.item_utilization(t.stock_units, t.rental_lines, *UTILIZATION_WINDOW, AS_OF)


def double_booked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.double_booked_items(_t(spark, tables_dir).rental_lines, AS_OF)


def idle_time_between_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.idle_time_between_rentals(_t(spark, tables_dir).rental_lines, AS_OF)


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.revenue_by_brand(t.rental_lines, t.stock_units, AS_OF)


def rental_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stock.rental_duration_quantiles(t.rental_lines, t.stock_units, AS_OF)


# Stored queries and updates -------------------------------------------------------------

def _entity_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in
            ["stock_units", "rental_orders", "rental_lines", "catalog_products", "attribute_dict", "accounts"]}


def parse_api_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.parse_api_specs(_t(spark, tables_dir).api_specs)


def dynamic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    filtered = registry.dynamic_filter(t.stock_units, t.api_specs, STOCK_API, STOCK_FILTERS)
    return filtered.select("item_id", "item_code", "brand", "category", "status", "sub_code")


def named_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return registry.named_query(spark, t.api_registry, t.api_specs, _entity_tables(t), STOCK_API,
                                {"category": "DAMAGED"}, PAGE_LIMIT, PAGE_OFFSET)


def joined_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return registry.joined_filter(t.rental_lines, "rental_lines",
                                  {"rental_orders": t.rental_orders, "stock_units": t.stock_units},
                                  LINE_JOINS, LINE_PREDICATES, LINE_COLUMNS)


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = _t(spark, tables_dir).stock_units.select("item_id")
    return registry.paginate(units, ["item_id"], PAGE_LIMIT, PAGE_OFFSET)


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = _t(spark, tables_dir).stock_units
    return registry.latest_row(units, "sub_code", LATEST_SUB_CODE, "created_at", ["item_code", "item_id"]) \
        .select("item_id", "item_code", "sub_code", "created_at")


def apply_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    targets = {"stock_units": t.stock_units, "rental_orders": t.rental_orders, "rental_lines": t.rental_lines}
    out = sinks.Output(spark, "apply_status_updates")
    judged = out.write("judged_requests", status_updates.judged_updates(t.request_log, t.api_specs, targets))
    updated = status_updates.update_tables(judged, t.api_specs, targets)
    for name, table in {"rejects": updated.rejects, **updated.tables}.items():
        out.write(name, table)
    return updated.changes


# Request log ----------------------------------------------------------------------------

def _replayed(spark: SparkSession, t: Tables, out: sinks.Output) -> replay.Replayed:
    """The replayed log, from requests that are decoded once and written, as are the judged closes."""
    targets = {"stock_units": t.stock_units, "rental_orders": t.rental_orders, "rental_lines": t.rental_lines}
    judged = replay.judged_requests(t.request_log, t.api_specs, targets)
    judged = replay.Requests(**{route: out.write(f"judged_{route}", rows) for route, rows in vars(judged).items()})
    return replay.replay_requests(judged, t.rental_orders, t.rental_lines, t.stock_units, t.attribute_dict, t.api_specs, out.write)


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every order, close, product and status-update request of the replayed log."""
    out = sinks.Output(spark, "replay_request_log")
    replayed = _replayed(spark, _t(spark, tables_dir), out)
    for name, table in replayed.tables.items():
        out.write(name, table)
    return out.write("outcomes", replayed.outcomes)


def unit_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a stock unit's category or status that the replayed log causes."""
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "unit_status_history")
    changes = out.write("unit_changes", _replayed(spark, t, out).unit_changes)
    return out.write("history", replay.unit_status_history(changes, t.stock_units))


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = sinks.Output(spark, "ingest_requests")
    typed = out.write("requests", requests.typed_requests(_t(spark, tables_dir).request_log))
    for name, table in requests.typed_tables(typed).items():
        out.write(name, table)
    return typed.select("request_seq", "route", "decoded", "error")


def request_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.request_retries(_t(spark, tables_dir).request_log)


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.late_requests(_t(spark, tables_dir).request_log, LATE_THRESHOLD_US)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.reject_summary(_t(spark, tables_dir).request_log)


def validate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.validate_addresses(_t(spark, tables_dir).request_log)


# Accounts -------------------------------------------------------------------------------

def _request_emails(t: Tables) -> DataFrame:
    """Emails named by decodable sign-up and profile requests."""
    signups = requests.decode_requests(t.request_log, "register").filter("decoded").select("email")
    patches = requests.decode_requests(t.request_log, "patchUser").filter("decoded").select("email")
    return signups.unionByName(patches)


def check_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.check_contacts(_t(spark, tables_dir).accounts)


def verified_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return accounts.verified_users(t.accounts, _request_emails(t))


def user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return accounts.user_ids(t.accounts, _request_emails(t))


def validate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.validate_accounts(_t(spark, tables_dir).request_log)


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return accounts.new_users(t.request_log, t.accounts)


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    verdicts = accounts.register_users(t.request_log, t.accounts)
    sinks.store(spark, "register_users", {"rejects": verdicts.filter("not accepted"),
                                          "accounts": accounts.registered_accounts(t.request_log, t.accounts)})
    return verdicts


def patch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    patched = accounts.patch_users(t.request_log, t.accounts)
    sinks.store(spark, "patch_users", {"accounts": patched.drop("changed")})
    return patched


def match_otp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.match_otp(_t(spark, tables_dir).otp_events)


def verify_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    sinks.store(spark, "verify_users", {"accounts": accounts.verified_accounts(t.accounts, t.otp_events)})
    return accounts.verify_users(t.accounts, t.otp_events)


def verify_otp_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    sinks.store(spark, "verify_otp_codes", {"accounts": accounts.verified_accounts(t.accounts, t.otp_events)})
    return accounts.verify_otp_codes(t.otp_events, t.accounts)


def replay_account_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts that the whole history of sign-ups, patches and code checks leaves."""
    t = _t(spark, tables_dir)
    out = sinks.Output(spark, "replay_account_log")
    signed_up = out.write("sign_ups", account_log.sign_ups(t.request_log))
    replayed = out.write("replayed", account_log.replay_accounts(signed_up, t.request_log, t.otp_events, t.accounts))
    out.write("accounts", account_log.next_accounts(replayed))
    out.write("rejects", account_log.rejected_sign_ups(replayed))
    return account_log.account_report(replayed)


# Outputs --------------------------------------------------------------------------------

def render_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    messages = notifications.render_notifications(t.request_log, t.rental_orders, t.rental_lines)
    return sinks.Output(spark, "render_notifications").write("outbox", messages)


def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    exported = sinks.export_results_json(_t(spark, tables_dir).rental_lines)
    sinks.write_json_lines(exported, f"{sinks.new_folder(spark, 'export_results_json')}/rental_lines")
    return exported


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _t(spark, tables_dir).uploads
    uploads.write_uploads(files, sinks.new_folder(spark, "ingest_uploads")).count()
    return uploads.stored_names(files)


# Streams --------------------------------------------------------------------------------
# Each runs to the end of the available input and keeps its checkpoint and outputs under
# the session's checkpoint folder, so a rerun resumes instead of starting over.

def stream_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_ingest.stream_request_ingest(spark, _t(spark, tables_dir).path("request_log"))


def stream_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and totals of every order request; headers and lines are committed by batch, the next stock written."""
    t = _t(spark, tables_dir)
    placed = stream_order_jobs.stream_orders(spark, t.path("request_log"))
    sinks.Output(spark, "stream_orders").write("stock_units", stream_order_jobs.rented_units(placed, t.stock_units))
    return placed.outcomes


def stream_accruals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_order_jobs.stream_accruals(spark, _t(spark, tables_dir).path("request_log"))


def stream_close_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    closed = stream_closing.stream_close_orders(spark, t.path("request_log"), t.rental_lines, t.stock_units)
    sinks.store(spark, "stream_close_orders", {"rental_lines": closed.lines, "stock_units": closed.stock_units})
    return closed.outcomes


def stream_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    targets = {"stock_units": t.stock_units, "rental_orders": t.rental_orders, "rental_lines": t.rental_lines}
    updated = stream_updates.stream_status_updates(spark, t.path("request_log"), t.api_specs, targets)
    sinks.store(spark, "stream_status_updates", updated.tables)
    return updated.changes


def stream_otp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_otp_jobs.stream_otp(spark, _t(spark, tables_dir).path("otp_events"))
