"""DuckDB reference SQL for the expected output of the warehouse jobs, used in tests."""

from orderlake.orders.sql import (
    ENCODED_DATE,
    EXPORT_LINES,
    KNOWN_CITIES,
    PAID_STATUSES,
    CAST_ERRORS,
    HAS_STAGING_ERROR,
    any_line_matches,
    round_to_cents,
    latest_paid_orders,
    sales_mart,
    staged_lines,
)


def _passes_quality_gate(items: str) -> str:
    return f"""(
        SELECT count(*) = least(count(DISTINCT order_item_id), count(transaction_id),
                                count(customer_id), count(unit_price))
               AND count(*) FILTER (payment_status NOT IN {PAID_STATUSES}) = 0
        FROM {items})"""


def _bronze_with_exports(condition: str = "true") -> str:
    return f"""(
        SELECT _id, document, ingested_at FROM (
            SELECT _id, document, exported_at AS ingested_at, line_id
            FROM {EXPORT_LINES} WHERE _id IS NOT NULL AND {condition}
            UNION ALL SELECT _id, document, ingested_at, NULL FROM bronze_orders)
        QUALIFY row_number() OVER (PARTITION BY _id
                                   ORDER BY line_id IS NULL, ingested_at DESC, line_id DESC) = 1)"""


BRONZE_WITH_COLLECTION = f"""(
    SELECT _id, CAST(to_json({{
               'transaction_id': transaction_id, 'processed_at': {{'$date': {ENCODED_DATE}}},
               'customer': customer, 'cart': cart, 'payment': payment}}) AS VARCHAR) AS document,
           TIMESTAMP '2026-08-15' AS ingested_at
    FROM order_documents
    UNION ALL SELECT * FROM bronze_orders ANTI JOIN order_documents USING (_id))"""

BRONZE_AFTER_EXPORTS = f"SELECT * FROM {_bronze_with_exports()}"

STAGED_LINES = f"SELECT * FROM {staged_lines('bronze_orders')}"

SALES_MART = f"SELECT * FROM {sales_mart('staged_items')}"

MART_AFTER_DAILY_RUN = f"""
    WITH silver AS MATERIALIZED {staged_lines(BRONZE_WITH_COLLECTION)}
    SELECT * FROM {sales_mart("silver")} WHERE {_passes_quality_gate("silver")}"""

MART_AFTER_GATED_RUNS = f"""
    WITH early AS (SELECT * FROM bronze_orders WHERE ingested_at < DATE '2026-06-21'),
         first_silver AS MATERIALIZED {staged_lines("early")},
         second_silver AS MATERIALIZED {staged_lines("bronze_orders")}
    SELECT *, (SELECT count(*) FROM second_silver) AS silver_rows FROM (
        SELECT *, 2 AS built_by_run FROM {sales_mart("second_silver")}
        WHERE {_passes_quality_gate("second_silver")}
        UNION ALL
        SELECT *, 1 FROM {sales_mart("first_silver")}
        WHERE {_passes_quality_gate("first_silver")} AND NOT {_passes_quality_gate("second_silver")})"""

RUN_HISTORY = f"""
    WITH runs AS (
        SELECT * FROM (SELECT exported_at AS run_at, count(DISTINCT _id) AS documents_loaded
                       FROM {EXPORT_LINES} GROUP BY 1),
        LATERAL (
            WITH bronze AS MATERIALIZED {_bronze_with_exports("exported_at <= run_at")},
                 silver AS MATERIALIZED {staged_lines("bronze")}
            SELECT CASE WHEN EXISTS (FROM {latest_paid_orders("bronze")} WHERE {HAS_STAGING_ERROR}) THEN 'failed'
                        WHEN {_passes_quality_gate("silver")} THEN 'published' ELSE 'blocked' END AS outcome,
                   (SELECT count(*) FROM bronze) AS bronze_rows,
                   (SELECT count(*) FROM silver) AS silver_rows,
                   (SELECT {{'rows': count(*), 'net': {round_to_cents("sum(net_revenue)")}}}
                    FROM {sales_mart("silver")}) AS mart))
    SELECT run_at AS exported_at, outcome, documents_loaded, bronze_rows,
           last(if(outcome <> 'failed', silver_rows, NULL) IGNORE NULLS) OVER so_far AS silver_rows,
           (last(if(outcome = 'published', mart, NULL) IGNORE NULLS) OVER so_far)['rows']
               AS mart_rows,
           (last(if(outcome = 'published', mart, NULL) IGNORE NULLS) OVER so_far)['net']
               AS mart_net_revenue
    FROM runs WINDOW so_far AS (ORDER BY run_at)"""

REACHES_SILVER = f"""((document ->> '$.payment.status') IN {PAID_STATUSES}
    AND json_array_length(document, '$.cart') > 0)"""
QUALITY_GATE_ERRORS = {
    "no_transaction": f"({REACHES_SILVER} AND (document ->> '$.transaction_id') IS NULL)",
    "no_customer": f"({REACHES_SILVER} AND (document ->> '$.customer.customer_id') IS NULL)",
    "no_price": f"({REACHES_SILVER} AND {any_line_matches('unit_price', 'figure IS NULL')})",
}
_VALIDATION_ERRORS = {
    **CAST_ERRORS,
    **QUALITY_GATE_ERRORS,
    "bad_premium": "(document ->> '$.customer.profile.is_premium') NOT IN ('true', 'false')",
}
_REJECTION_REASONS = ", ".join(
    f"if({condition}, '{reason}', NULL)"
    for reason, condition in _VALIDATION_ERRORS.items()
)

QUARANTINE_REASONS = f"""
    SELECT * FROM (
        SELECT line_id,
               unnest(CASE WHEN document IS NULL THEN ['not_json'] WHEN _id IS NULL THEN ['no_id']
                      ELSE [{_REJECTION_REASONS}] END) AS reason,
               exported_at
        FROM {EXPORT_LINES})
    WHERE reason IS NOT NULL"""

SILVER_AFTER_EXPORTS = f"SELECT * FROM {staged_lines(_bronze_with_exports())}"

MART_CHANGES = f"""
    WITH before AS {sales_mart(staged_lines("bronze_orders"))},
         after AS {sales_mart(staged_lines(BRONZE_WITH_COLLECTION))},
         sides AS (SELECT false AS is_new, * FROM (FROM before EXCEPT FROM after)
                   UNION ALL SELECT true, * FROM (FROM after EXCEPT FROM before))
    SELECT sale_date, shipping_city, shipping_state,
           CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert'
                ELSE 'delete' END AS change_type,
           max(total_orders) FILTER (NOT is_new) AS old_orders,
           max(total_orders) FILTER (is_new) AS new_orders,
           max(net_revenue) FILTER (NOT is_new) AS old_net_revenue,
           max(net_revenue) FILTER (is_new) AS new_net_revenue
    FROM sides GROUP BY ALL"""

BACKFILLED_MART = f"""
    WITH cleaned AS (
        SELECT staged_items.* REPLACE (coalesce(known_city, shipping_city) AS shipping_city)
        FROM staged_items LEFT JOIN {KNOWN_CITIES}
          ON city_key = upper(trim(shipping_city, ' '))
         AND date_trunc('month', processed_at) = DATE '2025-11-01')
    SELECT * FROM {sales_mart("cleaned")}"""

STATUS_PERIODS = f"""
    WITH seen AS (
        SELECT _id, seen_at, document ->> '$.payment.status' AS payment_status
        FROM (SELECT _id, document, exported_at AS seen_at, line_id
              FROM {EXPORT_LINES} WHERE _id IS NOT NULL
              UNION ALL SELECT _id, document, ingested_at, NULL FROM bronze_orders)
        QUALIFY row_number() OVER (PARTITION BY _id, seen_at ORDER BY line_id DESC NULLS LAST) = 1),
    changes AS (
        SELECT * FROM seen QUALIFY [payment_status] IS DISTINCT FROM
            lag([payment_status]) OVER (PARTITION BY _id ORDER BY seen_at))
    SELECT _id, CAST(row_number() OVER in_time AS INT) AS version_no, payment_status,
           seen_at AS valid_from, lead(seen_at) OVER in_time AS valid_to,
           valid_to IS NULL AS is_current
    FROM changes WINDOW in_time AS (PARTITION BY _id ORDER BY seen_at)"""
