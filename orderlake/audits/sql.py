"""DuckDB reference queries for the audits, used by the tests to verify the Spark results."""

from orderlake.audits.lines import ORDER_LEVEL_COLUMNS
from orderlake.mining.sql import connected_components
from orderlake.orders.sql import (
    LATEST_ORDERS,
    DATE_TEXT,
    EXPORT_LINES,
    GROSS,
    KNOWN_CITIES,
    NET_TOTAL,
    PAID_STATUSES,
    STAGING_ERRORS,
    round_to_cents,
    parse_timestamp_ntz,
    decoded_orders,
    latest_paid_orders,
    sales_mart,
    staged_lines,
)
from orderlake.plans.sql import BRONZE_AFTER_EXPORTS, QUALITY_GATE_ERRORS

_REQUIRED_COLUMNS = ("order_item_id", "transaction_id", "customer_id", "unit_price")
_LINE_COLUMNS = ("sku", "product_name", "unit_price", "quantity", "discount_applied")
_ALL_COLUMNS = ("order_item_id", "transaction_id", *ORDER_LEVEL_COLUMNS, *_LINE_COLUMNS)

DUPLICATE_KEYS = """
    SELECT order_item_id, count(*) AS n_records, count(DISTINCT line) AS n_variants
    FROM staged_items line WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

LINES_WITH_NULLS = " UNION ALL ".join(
    f"SELECT '{column}' AS failed_column, * FROM staged_items WHERE {column} IS NULL"
    for column in _REQUIRED_COLUMNS
)

UNEXPECTED_STATUSES = f"""
    SELECT payment_status, count(*) AS n_records FROM staged_items
    WHERE payment_status NOT IN {PAID_STATUSES} GROUP BY 1"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT 'not_null', '{column}', count(*) - count({column}) FROM staged_items"
    for column in _REQUIRED_COLUMNS
)

QUALITY_GATE_REPORT = f"""
    SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_open FROM (
        SELECT 'unique' AS test_name, 'order_item_id' AS column_name, count(*) AS failures
        FROM ({DUPLICATE_KEYS})
        UNION ALL {_NULL_COUNTS}
        UNION ALL
        SELECT 'accepted_values', 'payment_status', count(*) FROM ({UNEXPECTED_STATUSES}))"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in ORDER_LEVEL_COLUMNS
)

INCONSISTENT_ORDERS = f"""
    SELECT transaction_id, concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS conflicting_columns,
           count(*) AS line_count,
           count(DISTINCT (CAST(processed_at AS DATE), shipping_city, shipping_state)) AS mart_rows
    FROM staged_items WHERE transaction_id IS NOT NULL
    GROUP BY 1 HAVING conflicting_columns <> ''"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
               coalesce(max(uses), 0) AS top_count, top_count / nullif(count(*), 0) AS top_share
        FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS uses
              FROM staged_items)""" for column in _ALL_COLUMNS
)

CATALOG_MISMATCHES = f"""
    SELECT coalesce(line.sku, product.sku) AS sku,
           CASE WHEN count(product.sku) = 0 THEN 'unknown' WHEN count(line.sku) = 0 THEN 'unsold'
                ELSE 'listed' END AS catalog_status,
           count(line.sku) AS line_count,
           count(*) FILTER (unit_price < base_price) AS below_list,
           count(*) FILTER (unit_price > base_price) AS above_list,
           count(*) FILTER (line.product_name <> product.product_name) AS name_mismatches,
           {round_to_cents("sum(CAST(unit_price - base_price AS DECIMAL(22,2)) * quantity)")} AS price_gap
    FROM (SELECT * FROM staged_items WHERE sku IS NOT NULL) line
    FULL JOIN product_catalog product ON line.sku = product.sku GROUP BY 1"""

LOAD_COUNTS = f"""
    WITH lines AS (
        SELECT *, _id IS NOT NULL AND line_id = max(line_id) OVER (PARTITION BY _id, exported_at)
            AS wins
        FROM {EXPORT_LINES}),
    compared AS (
        SELECT lines.*,
               coalesce(lag(lines.document) OVER (PARTITION BY _id, wins ORDER BY exported_at),
                        bronze_orders.document) AS previous
        FROM lines LEFT JOIN bronze_orders USING (_id))
    SELECT exported_at, count(*) AS lines_read, count(*) - count(_id) AS rejected_lines,
           count(_id) FILTER (NOT wins) AS superseded_lines, count(*) FILTER (wins) AS upserted,
           count(*) FILTER (wins AND previous IS NULL) AS inserted,
           count(*) FILTER (wins AND previous <> document) AS changed,
           count(*) FILTER (wins AND previous = document) AS unchanged
    FROM compared GROUP BY 1"""

SCHEMA_DRIFT = rf"""
    SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
           CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(node.type) END AS json_type,
           count(DISTINCT line_id) AS line_count,
           min(exported_at) AS first_seen, max(exported_at) AS last_seen
    FROM {EXPORT_LINES}, json_tree(document) node WHERE node.fullkey <> '$' GROUP BY 1, 2"""

DOCUMENT_VERSIONS = """
    SELECT _id, document ->> '$.transaction_id' AS transaction_id, ingested_at,
           document ->> '$.payment.status' AS payment_status,
           row_number() OVER newest_first AS version_rank,
           count(*) OVER (PARTITION BY transaction_id) AS version_count,
           first(_id) OVER newest_first AS current_id
    FROM bronze_orders
    WINDOW newest_first AS (PARTITION BY transaction_id ORDER BY ingested_at DESC, _id DESC)"""

STAGING_OUTCOMES = f"""
    SELECT CAST(ingested_at AS DATE) AS load_day, count(*) AS bronze_documents,
           count(*) FILTER (fate = 'superseded') AS superseded,
           count(*) FILTER (fate = 'unpaid') AS unpaid,
           count(*) FILTER (fate = 'empty') AS without_lines,
           count(*) FILTER (fate = 'staged') AS staged_orders,
           CAST(sum(if(fate = 'staged', lines, 0)) AS BIGINT) AS staged_lines
    FROM (SELECT ingested_at, coalesce(json_array_length(document, '$.cart'), 0) AS lines,
                 CASE WHEN version_rank > 1 THEN 'superseded'
                      WHEN (payment_status IN {PAID_STATUSES}) IS NOT TRUE THEN 'unpaid'
                      WHEN lines = 0 THEN 'empty' ELSE 'staged' END AS fate
          FROM ({DOCUMENT_VERSIONS}) JOIN bronze_orders USING (_id, ingested_at))
    GROUP BY 1"""

_BLOCKERS = " UNION ALL ".join(
    f"""SELECT _id, document ->> '$.transaction_id' AS transaction_id, ingested_at,
               '{reason}' AS reason, '{step}' AS stops
        FROM kept WHERE {condition}"""
    for step, errors in {
        "staging": STAGING_ERRORS,
        "tests": QUALITY_GATE_ERRORS,
    }.items()
    for reason, condition in errors.items()
)

BLOCKING_DOCUMENTS = f"""
    WITH kept AS MATERIALIZED {latest_paid_orders(f"({BRONZE_AFTER_EXPORTS})")} {_BLOCKERS}"""

MART_RECONCILIATION = f"""
    SELECT reported.*, staged.* EXCLUDE (month_start, is_total),
           mart_orders - line_orders AS order_gap,
           {round_to_cents("mart_net_revenue - line_net_revenue")} AS revenue_gap
    FROM (SELECT month_start, grouping(month_start) = 1 AS is_total,
                 CAST(sum(total_orders) AS BIGINT) AS mart_orders,
                 {round_to_cents("coalesce(sum(net_revenue), 0)")} AS mart_net_revenue
          FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month_start
                FROM {sales_mart("staged_items")})
          GROUP BY ROLLUP (month_start) HAVING count(*) > 0) reported
    JOIN (SELECT month_start, grouping(month_start) = 1 AS is_total,
                 count(DISTINCT transaction_id) AS line_orders,
                 {round_to_cents(NET_TOTAL)} AS line_net_revenue,
                 {round_to_cents(f"coalesce(sum({GROSS}) FILTER (discount_applied IS NULL), 0)")}
                     AS gross_without_net
          FROM (SELECT *, CAST(date_trunc('month', processed_at) AS DATE) AS month_start
                FROM staged_items)
          GROUP BY ROLLUP (month_start)) staged
      ON reported.month_start IS NOT DISTINCT FROM staged.month_start
     AND reported.is_total = staged.is_total"""


def _deleted_order_sales_sql(older_than_source: bool) -> str:
    lines = f"""(
        SELECT * REPLACE (NULL AS shipping_city, NULL AS shipping_state)
        FROM {staged_lines(f"(FROM gone WHERE is_older = {older_than_source})")})"""
    return f"""
        SELECT sale_date, {older_than_source} AS older_than_source,
               * EXCLUDE (sale_date, shipping_city, shipping_state)
        FROM {sales_mart(lines)}"""


DELETED_ORDER_SALES = f"""
    WITH gone AS MATERIALIZED (
        SELECT *, coalesce(_id < (SELECT min(_id) FROM order_documents), false) AS is_older
        FROM (FROM {latest_paid_orders("bronze_orders")} ANTI JOIN order_documents USING (_id)) kept
        ANTI JOIN order_documents source
          ON source.transaction_id IS NOT DISTINCT FROM (kept.document ->> '$.transaction_id'))
    {_deleted_order_sales_sql(True)} UNION ALL {_deleted_order_sales_sql(False)}"""

ARRIVAL_LAGS = f"""
    SELECT load_day, count(*) AS document_count, count(*) - count(lag) AS undated,
           count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag IN (0, 1)) AS on_time,
           count(*) FILTER (lag > 1) AS late, CAST(max(lag) AS INT) AS max_lag_days,
           count(DISTINCT lag) FILTER (lag > 1) AS days_restated
    FROM (SELECT CAST(ingested_at AS DATE) AS load_day,
                 load_day - CAST({parse_timestamp_ntz(DATE_TEXT)} AS DATE) AS lag
          FROM bronze_orders)
    GROUP BY 1"""

_CONTENT_COLUMNS = """
    _id, transaction_id, processed_at,
    (customer.customer_id, customer.profile.age, customer.profile.is_premium,
     customer.shipping_address.city, customer.shipping_address.state,
     customer.shipping_address.zip_code) AS customer,
    [(line.sku, line.product_name, line.financials.unit_price, line.financials.quantity,
      line.financials.discount_applied) FOR line IN cart] AS cart,
    (payment.method, payment.status) AS payment"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(source.{field} IS DISTINCT FROM bronze.{field}, '{field}', NULL)"
    for field in ("transaction_id", "processed_at", "customer", "cart", "payment")
)

BRONZE_DIFF = f"""
    SELECT coalesce(source._id, bronze._id) AS _id,
           CASE WHEN bronze._id IS NULL THEN 'only_source'
                WHEN source._id IS NULL THEN 'only_bronze' ELSE 'changed' END AS difference,
           if(difference = 'changed', concat_ws(',', {_CHANGED_FIELD_EXPRS}), NULL) AS changed_fields
    FROM (SELECT {_CONTENT_COLUMNS} FROM order_documents) source
    FULL JOIN (SELECT {_CONTENT_COLUMNS} FROM {decoded_orders("bronze_orders")}) bronze
      ON source._id = bronze._id
    WHERE changed_fields IS DISTINCT FROM ''"""

DUPLICATE_TRANSACTIONS = """
    SELECT transaction_id, count(*) AS document_count,
           count(DISTINCT (processed_at, customer, cart, payment)) AS variant_count,
           count(DISTINCT customer.customer_id) AS customer_count,
           CASE WHEN customer_count > 1 THEN 'collision' WHEN variant_count = 1 THEN 'copy'
                ELSE 'revision' END AS duplicate_kind,
           max(_id) AS surviving_id
    FROM order_documents WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

_CART_VALUE = """list_sum([
    abs(CAST(line.financials.unit_price AS DECIMAL(22,2)) * line.financials.quantity)
    FOR line IN cart])"""

ORDERS_LOST_TO_COLLISIONS = f"""
    SELECT _id, transaction_id, customer.customer_id,
           if(cart IS NULL, NULL, {round_to_cents(f"coalesce({_CART_VALUE}, 0)")}) AS gross_value,
           max(_id) OVER (PARTITION BY transaction_id) AS hidden_by
    FROM order_documents WHERE transaction_id IS NOT NULL AND customer.customer_id IS NOT NULL
    QUALIFY _id < hidden_by AND payment.status IN {PAID_STATUSES}
        AND _id = max(_id) OVER (PARTITION BY transaction_id, customer.customer_id)"""

SIGN_CORRECTIONS = f"""
    SELECT sku, count(*) AS line_count, count(*) FILTER (unit_price < 0) AS negative_prices,
           count(*) FILTER (quantity < 0) AS negative_quantities,
           count(*) FILTER (quantity = 0) AS zero_quantities,
           {round_to_cents(f"coalesce(sum({GROSS}), 0)")} AS raw_gross,
           {round_to_cents(f"coalesce(sum(abs({GROSS})), 0)")} AS repaired_gross,
           {round_to_cents("repaired_gross - raw_gross")} AS repair_gain
    FROM (SELECT unnest(cart, recursive := true) FROM {LATEST_ORDERS}
          WHERE payment.status IN {PAID_STATUSES})
    GROUP BY 1"""

ALIAS_COVERAGE = f"""
    SELECT CAST(date_trunc('month', processed_at) AS DATE) AS month_start,
           CASE WHEN coalesce(trim(shipping_city, ' '), '') = '' THEN 'missing'
                WHEN known_city IS NULL THEN 'unlisted'
                WHEN known_city = shipping_city THEN 'proper' ELSE 'respelled' END AS city_is,
           count(DISTINCT shipping_city) AS spellings, count(*) AS line_count,
           {round_to_cents(NET_TOTAL)} AS net_revenue
    FROM staged_items LEFT JOIN {KNOWN_CITIES} ON city_key = upper(trim(shipping_city, ' '))
    GROUP BY 1, 2"""

_SPELLINGS = """(
    SELECT upper(trim(shipping_city, ' ')) AS city_key, count(*) AS line_count
    FROM staged_items WHERE trim(shipping_city, ' ') <> '' GROUP BY 1)"""


def _single_byte_keys_sql(relation: str) -> str:
    """Add ``coded``, the key with one byte per character, since DuckDB's edit distance counts bytes."""
    return f"""(
        WITH alphabet AS (
            SELECT string_agg(letter, '' ORDER BY code) AS letters,
                   string_agg(chr(CAST(code AS INT)), '' ORDER BY code) AS codes
            FROM (SELECT letter, row_number() OVER (ORDER BY letter) AS code FROM (
                SELECT unnest(string_split(city_key, '')) AS letter FROM {_SPELLINGS}
                UNION SELECT unnest(string_split(city_key, '')) FROM {KNOWN_CITIES})
                WHERE letter <> ''))
        SELECT keys.*, translate(city_key, letters, codes) AS coded FROM {relation} keys, alphabet)"""


CITY_SUGGESTIONS = f"""
    SELECT entered.city_key, line_count, known_city AS suggested_city,
           CAST(levenshtein(entered.coded, known.coded) AS INT) AS edit_distance
    FROM (FROM {_single_byte_keys_sql(_SPELLINGS)} ANTI JOIN {KNOWN_CITIES} USING (city_key)) entered
    LEFT JOIN {_single_byte_keys_sql(KNOWN_CITIES)} known ON levenshtein(entered.coded, known.coded) <= 2
    QUALIFY row_number() OVER (PARTITION BY entered.city_key
                               ORDER BY edit_distance, known_city) = 1"""

SPELLING_CLUSTERS = f"""
    WITH spellings AS MATERIALIZED (SELECT *, city_key AS node FROM {_single_byte_keys_sql(_SPELLINGS)}),
    links AS MATERIALIZED (
        SELECT a.node, b.node AS other FROM spellings a JOIN spellings b
          ON least(length(a.node), length(b.node)) >= 6 AND levenshtein(a.coded, b.coded) = 1)
    SELECT city_key, line_count,
           first(city_key) OVER (PARTITION BY component ORDER BY line_count DESC, city_key)
               AS cluster_name,
           count(*) OVER (PARTITION BY component) AS cluster_size
    FROM spellings JOIN {connected_components("spellings", "links")} USING (node)"""

ZIP_STATE_VALIDATION = """
    SELECT _id, city AS postal_city, state_code AS postal_state,
           CASE WHEN prefix IS NULL THEN 'invalid_zip' WHEN prefix_from IS NULL THEN 'no_range'
                WHEN state IS NULL OR state_code IS NULL THEN 'state_unknown'
                WHEN state = state_code THEN 'state_agrees' ELSE 'state_differs' END AS verdict
    FROM (SELECT _id, customer.shipping_address.state AS state,
                 trim(customer.shipping_address.zip_code, ' ') AS zip,
                 if(regexp_full_match(zip, '[0-9]{5}-?[0-9]{3}'), TRY_CAST(zip[:5] AS INT), NULL)
                     AS prefix
          FROM order_documents)
    LEFT JOIN postal_ranges ON prefix BETWEEN prefix_from AND prefix_to
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(prefix_to AS BIGINT) - prefix_from,
                                                         prefix_from, city, state_code) = 1"""
