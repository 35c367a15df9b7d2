"""Gold tables other than the sales mart. Each is fully refreshed from the silver table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from orderlake.orders.sales import sales_performance
from orderlake.plans.tables import ORDER_ITEMS
from orderlake.reports import customers, estimates, products
from orderlake.sources.warehouse import Warehouse

GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "weekly_sales": lambda items: sales_performance(items, "week"),
    "order_facts": customers.order_facts,
    "customers": customers.customer_dimension,
    "products": products.product_performance,
    "daily_customer_sketches": estimates.daily_customer_sketches,
    "monthly_customer_sketches": estimates.monthly_customer_sketches,
    "sampled_items": estimates.sample_orders,
}


def rebuild_gold(
    warehouse: Warehouse, table_names: Iterable[str] = GOLD_TABLES
) -> None:
    """Rebuild the given `GOLD_TABLES` (all by default) from a single silver snapshot."""
    items = warehouse[ORDER_ITEMS].read()
    for name in table_names:
        warehouse.materialize(GOLD_TABLES[name](items), name, "gold")
