"""DuckDB reference SQL for the order model and its queries, used to verify Spark results."""

from orderlake.orders.staging import CITY_ALIASES


def divide_to_cents(amount: str, count: str) -> str:
    """Divide and round to cents using integer arithmetic, as DuckDB decimal division is inexact."""
    micros = f"CAST(abs({amount}) * 1000000 AS HUGEINT)"
    cents = f"({micros} + 5000 * ({count})) // nullif(10000 * ({count}), 0)"
    return f"CAST(CAST(sign({amount}) * ({cents}) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


def round_to_cents(amount: str) -> str:
    """Round a decimal amount to cents."""
    return f"CAST(round({amount}, 2) AS DECIMAL(18,2))"


def parse_timestamp_ntz(expr: str) -> str:
    """Parse an ISO timestamp, ignoring its UTC offset. Invalid input yields null."""
    return rf"TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"


def is_invalid_integer(expr: str) -> str:
    """Build a predicate matching non-null strings that are not valid 32-bit integers."""
    is_integer = rf"regexp_full_match({expr}, '\s*[+-]?\d+\s*')"
    return f"({expr} IS NOT NULL AND (TRY_CAST({expr} AS INT) IS NULL OR NOT {is_integer}))"


def fails_cast(data_type: str, expr: str) -> str:
    """Build a predicate matching non-null strings that cannot be cast to ``data_type``."""
    return f"({expr} IS NOT NULL AND TRY_CAST({expr} AS {data_type}) IS NULL)"


def cart_financial_values(field: str) -> str:
    """Extract a ``financials`` field from each cart line of ``document`` as a list of strings."""
    return f"[line ->> '$.financials.{field}' FOR line IN json_extract(document, '$.cart[*]')]"


def any_line_matches(field: str, condition: str) -> str:
    """Check whether any cart line meets ``condition``, which refers to the field as ``figure``."""
    return f"coalesce(list_bool_or([{condition} FOR figure IN {cart_financial_values(field)}]), false)"


PAID_STATUSES = "('COMPLETED', 'REFUNDED')"
GROSS = "CAST(unit_price AS DECIMAL(22,2)) * quantity"
NET = f"{GROSS} * (1 - discount_applied)"
NET_TOTAL = f"coalesce(sum({NET}), 0)"

DATE_TEXT = """(document ->> '$.processed_at."$date"')"""
CAST_ERRORS = {
    "bad_date": f"({DATE_TEXT} IS NOT NULL AND {parse_timestamp_ntz(DATE_TEXT)} IS NULL)",
    "bad_age": is_invalid_integer("(document ->> '$.customer.profile.age')"),
    "bad_premium": fails_cast(
        "BOOLEAN", "(document ->> '$.customer.profile.is_premium')"
    ),
    "bad_cart": "(coalesce(json_type(document, '$.cart'), 'NULL') NOT IN ('NULL', 'ARRAY'))",
    "bad_quantity": any_line_matches("quantity", is_invalid_integer("figure")),
    "bad_price": any_line_matches("unit_price", fails_cast("DECIMAL(12,2)", "figure")),
    "bad_discount": any_line_matches(
        "discount_applied", fails_cast("DECIMAL(5,4)", "figure")
    ),
}
STAGING_ERRORS = CAST_ERRORS | {
    "quantity_overflow": any_line_matches(
        "quantity", r"regexp_full_match(figure, '\s*-0*2147483648\s*')"
    )
}
HAS_STAGING_ERROR = f"({' OR '.join(STAGING_ERRORS.values())})"

# Export lines with the extracted id. ``document`` is the raw text, or null if not a JSON object.
EXPORT_LINES = """(
    SELECT *, CASE WHEN json_type(document, '$._id."$oid"') = 'VARCHAR'
                   THEN document ->> '$._id."$oid"'
                   WHEN json_type(document, '$._id') = 'VARCHAR' THEN document ->> '$._id'
              END AS _id
    FROM (SELECT line_id, exported_at,
                 CASE WHEN json_valid(document) AND regexp_matches(document, '^\\s*\\{')
                      THEN document END AS document
          FROM order_exports))"""

LATEST_ORDERS = """(
    SELECT * FROM order_documents WHERE transaction_id IS NOT NULL
    QUALIFY _id = max(_id) OVER (PARTITION BY transaction_id))"""

KNOWN_CITIES = """(
    SELECT upper(trim(spelling, ' ')) AS city_key, min(city) AS known_city
    FROM city_aliases WHERE spelling IS NOT NULL AND city IS NOT NULL GROUP BY 1)"""

ENCODED_DATE = """strftime(processed_at, '%Y-%m-%dT%H:%M:%S')
    || replace(strftime(processed_at, '.%g'), '.000', '') || 'Z'"""


def latest_paid_orders(bronze: str) -> str:
    """Select the latest document per order in ``bronze``, then filter to paid orders."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM {bronze}
            QUALIFY row_number() OVER (PARTITION BY document ->> '$.transaction_id'
                                       ORDER BY ingested_at DESC, _id DESC) = 1)
        WHERE (document ->> '$.payment.status') IN {PAID_STATUSES})"""


def staged_lines(bronze: str) -> str:
    """Flatten the latest paid orders into typed cart lines, skipping orders with staging errors."""
    city = "(document ->> '$.customer.shipping_address.city')"
    return f"""(
        SELECT md5((document ->> '$.transaction_id') || '_' || position) AS order_item_id,
               document ->> '$.transaction_id' AS transaction_id,
               {parse_timestamp_ntz(DATE_TEXT)} AS processed_at,
               document ->> '$.customer.customer_id' AS customer_id,
               TRY_CAST(document ->> '$.customer.profile.age' AS INT) AS customer_age,
               TRY_CAST(document ->> '$.customer.profile.is_premium' AS BOOLEAN) AS is_premium,
               coalesce((MAP {CITY_ALIASES!r})[upper(trim({city}, ' '))], {city}) AS shipping_city,
               document ->> '$.customer.shipping_address.state' AS shipping_state,
               document ->> '$.payment.method' AS payment_method,
               document ->> '$.payment.status' AS payment_status,
               line ->> '$.sku' AS sku,
               line ->> '$.product_name' AS product_name,
               abs(TRY_CAST(line ->> '$.financials.unit_price' AS DECIMAL(12,2))) AS unit_price,
               abs(TRY_CAST(line ->> '$.financials.quantity' AS INT)) AS quantity,
               TRY_CAST(line ->> '$.financials.discount_applied' AS DECIMAL(5,4))
                   AS discount_applied
        FROM (SELECT document, unnest(cart) AS line, generate_subscripts(cart, 1) AS position
              FROM (SELECT document, json_extract(document, '$.cart[*]') AS cart
                    FROM {latest_paid_orders(bronze)} WHERE NOT {HAS_STAGING_ERROR})))"""


def sales_mart(items: str, grain: str = "day") -> str:
    """Build the sales mart query over the ``items`` relation."""
    return f"""(
        SELECT CAST(date_trunc('{grain}', processed_at) AS TIMESTAMP) AS sale_date,
               shipping_city, shipping_state,
               count(DISTINCT transaction_id) AS total_orders,
               count(DISTINCT customer_id) AS unique_customers,
               CAST(sum(quantity) AS BIGINT) AS total_items_sold,
               {round_to_cents(f"sum({GROSS})")} AS gross_revenue,
               {round_to_cents(f"sum({NET})")} AS net_revenue,
               {divide_to_cents(f"sum({NET})", "count(DISTINCT transaction_id)")} AS average_ticket
        FROM {items} GROUP BY ALL)"""


def decoded_orders(bronze: str) -> str:
    """Parse documents into typed nested orders. Values that fail to cast become null."""
    customer_schema = """{"customer_id": "VARCHAR", "profile": {"age": "INT", "is_premium": "BOOLEAN"},
        "shipping_address": {"city": "VARCHAR", "state": "VARCHAR", "zip_code": "VARCHAR"}}"""
    cart_schema = """[{"sku": "VARCHAR", "product_name": "VARCHAR", "financials":
        {"unit_price": "DECIMAL(12,2)", "quantity": "INT", "discount_applied": "DECIMAL(5,4)"}}]"""
    return f"""(
        SELECT _id, document ->> '$.transaction_id' AS transaction_id,
               {parse_timestamp_ntz(DATE_TEXT)} AS processed_at,
               from_json(document -> '$.customer', '{customer_schema}') AS customer,
               from_json(document -> '$.cart', '{cart_schema}') AS cart,
               from_json(document -> '$.payment', '{{"method": "VARCHAR", "status": "VARCHAR"}}')
                   AS payment
        FROM {bronze})"""


def _hash_bucket(salt: str, key: str) -> str:
    return f"CAST('0x' || md5('{salt}:' || {key})[:8] AS BIGINT) % 100"


DECODED_ORDERS = f"SELECT * FROM {decoded_orders('bronze_orders')}"

CANONICAL_CITIES = f"""
    SELECT _id, customer.shipping_address.city AS raw_city,
           coalesce(known_city, raw_city) AS shipping_city, known_city IS NOT NULL AS is_mapped
    FROM order_documents
    LEFT JOIN {KNOWN_CITIES} ON city_key = upper(trim(customer.shipping_address.city, ' '))"""

NESTED_ORDERS = """
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderdate AS processed_at,
           coalesce(cart, []) AS cart
    FROM orders LEFT JOIN (
        SELECT l_orderkey,
               list({'sku': 'SKU-' || l_partkey, 'product_name': p_name,
                     'financials': {'unit_price': p_retailprice, 'quantity': l_quantity,
                                    'discount_applied': l_discount}}
                    ORDER BY l_linenumber, l_partkey, l_quantity, l_discount) AS cart
        FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY 1
    ) ON l_orderkey = o_orderkey"""

CORRUPTED_ORDERS = f"""
    SELECT _id, transaction_id, processed_at,
           CASE WHEN customer.shipping_address IS NULL THEN customer
           ELSE struct_update(customer, shipping_address := struct_update(
               customer.shipping_address,
               city := CASE WHEN {_hash_bucket("city", "_id")} < 14
                            THEN upper(customer.shipping_address.city)
                            WHEN {_hash_bucket("city", "_id")} < 28
                            THEN lower(customer.shipping_address.city)
                            ELSE customer.shipping_address.city END)) END AS customer,
           list_transform(cart, lambda line, position:
               CASE WHEN line.financials IS NULL THEN line
               ELSE struct_update(line, financials := struct_update(
                   line.financials,
                   unit_price := if({_hash_bucket("price", "_id || '_' || position")} < 2,
                                    -line.financials.unit_price, line.financials.unit_price),
                   quantity := if({_hash_bucket("qty", "_id || '_' || position")} < 2,
                                  CAST(-(position % 3) AS INT), line.financials.quantity))) END
           ) AS cart,
           CASE WHEN payment IS NOT NULL AND {_hash_bucket("method", "_id")} < 5
                THEN {{'method': NULL, 'status': payment.status}} ELSE payment END AS payment
    FROM order_documents"""
