"""All reference SQL by query name (DuckDB dialect over the tables as views by name)."""

from __future__ import annotations

from hirebook.operators.accounts_sql import ACCOUNTS_SQL
from hirebook.operators.billing_sql import BILLING_SQL
from hirebook.operators.orders_sql import ORDER_REPORTS_SQL
from hirebook.operators.request_log_sql import REQUEST_LOG_SQL
from hirebook.operators.stock_sql import STOCK_SQL
from hirebook.plans.closing_sql import CLOSING_SQL
from hirebook.plans.orders_sql import ORDERS_SQL
from hirebook.plans.products_sql import PRODUCTS_SQL
from hirebook.plans.registry_sql import REGISTRY_SQL
from hirebook.sources.requests_sql import INGEST_REQUESTS_SQL


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {"ingest_requests": INGEST_REQUESTS_SQL}
    for group in (BILLING_SQL, ORDERS_SQL, PRODUCTS_SQL, CLOSING_SQL, ACCOUNTS_SQL, STOCK_SQL, REGISTRY_SQL,
                  REQUEST_LOG_SQL, ORDER_REPORTS_SQL):
        out.update(group)
    return out
