"""Exact DuckDB reference queries used in tests to validate the mining results."""

_BASKET_ITEMS = """(
    SELECT DISTINCT transaction_id, sku FROM staged_items
    WHERE transaction_id IS NOT NULL AND sku IS NOT NULL)"""

PRODUCT_AFFINITIES = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM {_BASKET_ITEMS})
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT transaction_id) FROM members) / (a.orders * b.orders)
               AS lift
    FROM members a JOIN members b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
    GROUP BY a.sku, b.sku, a.orders, b.orders HAVING count(*) >= 2"""

PRODUCT_BUNDLES = f"""
    WITH RECURSIVE members AS {_BASKET_ITEMS},
    baskets AS (SELECT count(DISTINCT transaction_id) AS n FROM members),
    found AS (
        SELECT transaction_id, [sku] AS skus FROM members
        UNION ALL
        SELECT transaction_id, list_append(skus, sku)
        FROM found JOIN members USING (transaction_id) WHERE sku > skus[-1]
        QUALIFY count(*) OVER (PARTITION BY found.skus, sku)
            >= (SELECT greatest(3, n / 1000) FROM baskets))
    SELECT skus, CAST(len(skus) AS INT) AS set_size, count(*) AS order_count,
           count(*) / (SELECT n FROM baskets) AS support
    FROM found WHERE len(skus) > 1 GROUP BY skus"""


def connected_components(nodes: str, edges: str) -> str:
    """Build SQL mapping each of ``nodes`` to the minimum node reachable via symmetric ``edges``."""
    return f"""(
        WITH RECURSIVE least_reached(node, component) USING KEY (node) AS (
            SELECT node, node FROM {nodes}
            UNION ALL
            SELECT known.node, min(changed.component)
            FROM least_reached changed JOIN {edges} edge ON edge.node = changed.node
            JOIN recurring.least_reached known ON known.node = edge.other
            WHERE changed.component < known.component GROUP BY 1)
        SELECT * FROM least_reached)"""


LINKED_ACCOUNTS = f"""
    WITH identities AS (
        SELECT DISTINCT customer.customer_id AS node, customer.profile.age AS age,
               customer.shipping_address.zip_code AS zip_code
        FROM order_documents WHERE customer.customer_id IS NOT NULL),
    accounts AS (SELECT DISTINCT node FROM identities),
    links AS (
        SELECT a.node, b.node AS other FROM identities a JOIN identities b USING (age, zip_code)
        WHERE regexp_full_match(zip_code, '[0-9]{{5}}-[0-9]{{3}}'))
    SELECT node AS customer_id, component AS group_id,
           count(*) OVER (PARTITION BY component) AS group_size
    FROM {connected_components("accounts", "links")}"""
