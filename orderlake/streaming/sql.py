"""DuckDB reference queries that tests compare with the streaming jobs' final results."""

from orderlake.orders.sql import (
    DATE_TEXT,
    EXPORT_LINES,
    KNOWN_CITIES,
    any_line_matches,
    parse_timestamp_ntz,
    sales_mart,
    staged_lines,
)
from orderlake.plans.sql import QUALITY_GATE_ERRORS

_ORDER_LINES = f"""(
    SELECT * FROM (SELECT *, document ->> '$.transaction_id' AS transaction_id,
                          document ->> '$.payment.status' AS payment_status
                   FROM {EXPORT_LINES})
    WHERE transaction_id IS NOT NULL)"""

LATEST_EXPORT_LINES = f"""
    SELECT _id, document, exported_at AS ingested_at FROM {EXPORT_LINES} WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC, line_id DESC) = 1"""

MART_FROM_EXPORTS = (
    f"SELECT * FROM {sales_mart(staged_lines(f'({LATEST_EXPORT_LINES})'))}"
)

FIRST_SEEN_ORDERS = f"""
    SELECT transaction_id, exported_at AS first_seen_at,
           document ->> '$.customer.customer_id' AS customer_id, payment_status,
           coalesce(known_city, city) AS shipping_city
    FROM (SELECT *, document ->> '$.customer.shipping_address.city' AS city FROM {_ORDER_LINES}
          QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at, line_id) = 1)
    LEFT JOIN {KNOWN_CITIES} ON city_key = upper(trim(city, ' '))"""

REFUND_MATCHES = f"""
    SELECT transaction_id, completed_seen_at, min(exported_at) AS refunded_seen_at,
           CAST(date_diff('day', completed_seen_at, min(exported_at)) AS INT) AS days_to_refund
    FROM (SELECT *, min(exported_at) FILTER (payment_status = 'COMPLETED')
                        OVER (PARTITION BY transaction_id) AS completed_seen_at
          FROM {_ORDER_LINES})
    WHERE payment_status = 'REFUNDED' AND exported_at > completed_seen_at
    GROUP BY 1, 2"""

LOAD_QUALITY = f"""
    SELECT exported_at, count(*) AS lines_read, count(*) - count(document) AS unreadable,
           count(document) - count(document ->> '$.payment.method') AS missing_method,
           count(*) FILTER ({any_line_matches("unit_price", "TRY_CAST(figure AS DECIMAL(38,12)) < 0")})
               AS negative_price,
           count(*) FILTER ({any_line_matches("quantity", "TRY_CAST(figure AS DECIMAL(38,12)) <= 0")})
               AS nonpositive_quantity,
           count(*) FILTER ({" OR ".join(QUALITY_GATE_ERRORS.values())}) AS gate_risks,
           gate_risks > 0 AS needs_attention
    FROM {EXPORT_LINES} GROUP BY 1"""

PAYMENT_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 30 MINUTE, sold_at) - to_minutes(back) AS window_start,
           payment_method, count(DISTINCT transaction_id) AS attempts,
           count(DISTINCT transaction_id) FILTER (payment_status = 'FAILED') AS failed,
           failed / attempts AS failure_rate
    FROM (SELECT *, {parse_timestamp_ntz(DATE_TEXT)} AS sold_at, unnest([0, 30]) AS back,
                 document ->> '$.payment.method' AS payment_method
          FROM {_ORDER_LINES})
    WHERE sold_at IS NOT NULL GROUP BY 1, 2"""
