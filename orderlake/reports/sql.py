"""DuckDB reference queries for the exact reports, used by the tests to verify Spark's results."""

from orderlake.orders.sql import (
    LATEST_ORDERS,
    GROSS,
    NET,
    NET_TOTAL,
    PAID_STATUSES,
    round_to_cents,
    divide_to_cents,
    sales_mart,
)

_MART = sales_mart("staged_items")
_DAY = "CAST(processed_at AS DATE)"
_WEEK = "CAST(date_trunc('week', processed_at) AS DATE)"
_MONTH = "CAST(date_trunc('month', processed_at) AS DATE)"
_ATTRIBUTED_LINES = (
    "(FROM staged_items WHERE customer_id IS NOT NULL AND processed_at IS NOT NULL)"
)

_MART_MEASURES = f"""
    {round_to_cents("sum(net_revenue)")} AS net_revenue,
    CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders,
    {divide_to_cents("sum(net_revenue)", "sum(total_orders)")} AS average_ticket"""

_LINE_MEASURES = f"""
    count(DISTINCT transaction_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    {round_to_cents(NET_TOTAL)} AS net_revenue,
    {divide_to_cents(NET_TOTAL, "count(DISTINCT transaction_id)")} AS average_ticket"""

EXECUTIVE_KPIS = f"SELECT {_MART_MEASURES} FROM {_MART}"

WEEKLY_REVENUE = f"""
    SELECT * EXCLUDE (average_ticket) FROM (
        SELECT CAST(date_trunc('week', sale_date) AS TIMESTAMP) AS week_start,
               {round_to_cents("sum(gross_revenue)")} AS gross_revenue, {_MART_MEASURES}
        FROM {_MART} GROUP BY 1)"""

WEEKLY_MART = f"SELECT * FROM {sales_mart('staged_items', 'week')}"

CITY_RANKING = f"""
    SELECT *, if(net_revenue IS NULL, NULL, rank() OVER (ORDER BY net_revenue DESC NULLS LAST))
        AS revenue_rank
    FROM (SELECT shipping_city, {_MART_MEASURES} FROM {_MART} GROUP BY 1)"""

FILTERED_PANELS = f"""
    SELECT CASE grouping(week_start, shipping_city) WHEN 1 THEN 'week' WHEN 2 THEN 'city'
                ELSE 'kpi' END AS panel,
           week_start, shipping_city, {_MART_MEASURES}
    FROM (SELECT *, CAST(date_trunc('week', sale_date) AS TIMESTAMP) AS week_start FROM {_MART}
          WHERE sale_date >= DATE '2025-10-01' AND sale_date < DATE '2025-12-01'
            AND shipping_city IN ('São Luís', 'São Paulo') AND shipping_state IN ('KV', 'ZN'))
    GROUP BY GROUPING SETS ((), (week_start), (shipping_city))"""

NUMBERED_MART = f"""
    SELECT row_number() OVER (ORDER BY sale_date DESC NULLS FIRST, net_revenue DESC NULLS FIRST,
                              shipping_city NULLS LAST, shipping_state NULLS LAST) AS row_position,
           *
    FROM {_MART}"""

SALES_ROLLUP = f"""
    SELECT CASE grouping(month_start, shipping_state, shipping_city) WHEN 0 THEN 'city'
                WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'total' END AS rollup_level,
           month_start, shipping_state, shipping_city, {_LINE_MEASURES}
    FROM (SELECT *, {_MONTH} AS month_start FROM staged_items)
    GROUP BY ROLLUP (month_start, shipping_state, shipping_city) HAVING count(*) > 0"""

SALES_BY_PROFILE = f"""
    SELECT coalesce(nullif(concat_ws(',', if(grouping(is_premium) = 0, 'is_premium', NULL),
                                     if(grouping(age_band) = 0, 'age_band', NULL),
                                     if(grouping(payment_method) = 0, 'payment_method', NULL)),
                           ''), 'none') AS grouped_by,
           is_premium, age_band, payment_method, {_LINE_MEASURES}
    FROM (SELECT *, CAST(floor(customer_age / 10) * 10 AS INT) AS age_band FROM staged_items)
    GROUP BY CUBE (is_premium, age_band, payment_method) HAVING count(*) > 0"""

DAILY_TREND = f"""
    WITH daily AS (
        SELECT shipping_state AS state, {_DAY} AS sold_on, {NET_TOTAL} AS net
        FROM staged_items WHERE processed_at IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT state AS shipping_state,
               CAST(unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY)) AS DATE)
                   AS sale_day
        FROM daily GROUP BY 1),
    series AS (
        SELECT calendar.*, coalesce(net, 0) AS net,
               sum(coalesce(net, 0)) OVER last_week AS week_net, count(*) OVER last_week AS days
        FROM calendar
        LEFT JOIN daily ON state IS NOT DISTINCT FROM shipping_state AND sold_on = sale_day
        WINDOW last_week AS (PARTITION BY shipping_state ORDER BY sale_day ROWS 6 PRECEDING))
    SELECT shipping_state, sale_day, {round_to_cents("net")} AS net_revenue,
           {round_to_cents("sum(net) OVER by_day")} AS accumulated_revenue,
           {divide_to_cents("week_net", "days")} AS average_7_days,
           {round_to_cents("lag(net, 7) OVER by_day")} AS week_ago_revenue
    FROM series WINDOW by_day AS (PARTITION BY shipping_state ORDER BY sale_day)"""

PEAK_WEEKS = f"""
    WITH weekly AS (
        SELECT shipping_city, {_WEEK} AS week_start, {NET_TOTAL} AS net
        FROM staged_items GROUP BY ALL)
    SELECT this.shipping_city, this.week_start, {round_to_cents("this.net")} AS net_revenue,
           {divide_to_cents("sum(past.net)", "8")} AS baseline_revenue,
           this.net * 8 / sum(past.net) AS peak_ratio
    FROM weekly this JOIN weekly past
      ON past.shipping_city = this.shipping_city AND past.net > 0
     AND this.week_start - past.week_start BETWEEN 7 AND 56
    GROUP BY this.shipping_city, this.week_start, this.net
    HAVING count(*) = 8 AND this.net * 16 >= sum(past.net) * 3"""

REFUND_SHARES = f"""
    SELECT {_MONTH} AS month_start, shipping_city, {round_to_cents(NET_TOTAL)} AS reported_revenue,
           {round_to_cents(f"coalesce(sum({NET}) FILTER (payment_status = 'REFUNDED'), 0)")}
               AS refunded_revenue,
           {round_to_cents(f"coalesce(sum({NET}) FILTER (payment_status = 'COMPLETED'), 0)")}
               AS kept_revenue,
           count(DISTINCT transaction_id) AS total_orders,
           count(DISTINCT transaction_id) FILTER (payment_status = 'REFUNDED') AS refunded_orders,
           refunded_orders / nullif(total_orders, 0) AS refund_rate
    FROM staged_items GROUP BY 1, 2"""

TICKET_PERCENTILES = f"""
    SELECT shipping_city, len(tickets) AS total_orders,
           tickets[(total_orders * 50 + 99) // 100] AS ticket_p50,
           tickets[(total_orders * 90 + 99) // 100] AS ticket_p90,
           tickets[(total_orders * 99 + 99) // 100] AS ticket_p99, tickets[-1] AS ticket_max
    FROM (SELECT shipping_city, list(ticket ORDER BY ticket) AS tickets
          FROM (SELECT shipping_city, {round_to_cents(NET_TOTAL)} AS ticket FROM staged_items
                WHERE transaction_id IS NOT NULL GROUP BY shipping_city, transaction_id)
          GROUP BY 1)"""

ORDER_FACTS = f"""
    WITH facts AS (
        SELECT transaction_id, min(processed_at) AS processed_at, min(customer_id) AS customer_id,
               count(*) AS line_count, count(DISTINCT sku) AS distinct_skus,
               {round_to_cents(f"coalesce(sum({GROSS}), 0)")} AS gross_value, {round_to_cents(NET_TOTAL)} AS net_value
        FROM staged_items WHERE transaction_id IS NOT NULL GROUP BY 1)
    SELECT * FROM facts LEFT JOIN (
        SELECT transaction_id, row_number() OVER history AS order_no,
               CAST({_DAY} - lag({_DAY}) OVER history AS INT) AS days_since_previous
        FROM facts WHERE customer_id IS NOT NULL AND processed_at IS NOT NULL
        WINDOW history AS (PARTITION BY customer_id ORDER BY processed_at, transaction_id)
    ) USING (transaction_id)"""

_LAST_KNOWN = ", ".join(
    f"first({c} ORDER BY processed_at DESC NULLS LAST, {c} DESC) FILTER ({c} IS NOT NULL) AS {c}"
    for c in ("customer_age", "is_premium", "shipping_city")
)

CUSTOMER_DIMENSION = f"""
    SELECT customer_id, {_LAST_KNOWN},
           min(processed_at) AS first_order_at, max(processed_at) AS last_order_at,
           count(DISTINCT transaction_id) AS total_orders, {round_to_cents(NET_TOTAL)} AS lifetime_revenue
    FROM staged_items WHERE customer_id IS NOT NULL GROUP BY 1"""

ACTIVE_CUSTOMERS = f"""
    WITH seen AS (SELECT DISTINCT shipping_city, {_DAY} AS sale_day, customer_id FROM {_ATTRIBUTED_LINES})
    SELECT today.shipping_city, today.sale_day,
           count(DISTINCT customer_id) FILTER (seen.sale_day = today.sale_day) AS customers_1_day,
           count(DISTINCT customer_id) FILTER (seen.sale_day > today.sale_day - 7)
               AS customers_7_days,
           count(DISTINCT customer_id) AS customers_28_days
    FROM (SELECT DISTINCT shipping_city, sale_day FROM seen) today
    JOIN seen ON seen.shipping_city IS NOT DISTINCT FROM today.shipping_city
             AND today.sale_day - seen.sale_day BETWEEN 0 AND 27
    GROUP BY 1, 2"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT customer_id, min({_MONTH}) AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {_ATTRIBUTED_LINES} GROUP BY 1)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, {_MONTH}) AS INT) AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention, {round_to_cents(NET_TOTAL)} AS net_revenue
    FROM {_ATTRIBUTED_LINES} JOIN cohorts USING (customer_id) GROUP BY 1, 2, cohort_size"""

RFM_METRICS = f"""
    SELECT customer_id, CAST(max(max({_DAY})) OVER () - max({_DAY}) AS INT) AS recency_days,
           count(DISTINCT transaction_id) AS total_orders, {round_to_cents(NET_TOTAL)} AS net_revenue
    FROM {_ATTRIBUTED_LINES} GROUP BY 1"""


def _quintile_score(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INT)"


RFM_SCORES = f"""
    SELECT *, {_quintile_score("recency_days DESC")} AS recency_score,
           {_quintile_score("total_orders")} AS frequency_score, {_quintile_score("net_revenue")} AS monetary_score
    FROM ({RFM_METRICS})"""

TOP_PRODUCTS = f"""
    SELECT shipping_city,
           CAST(row_number() OVER (PARTITION BY shipping_city
                                   ORDER BY {round_to_cents(NET_TOTAL)} DESC, sku) AS INT) AS product_rank,
           sku, {round_to_cents(NET_TOTAL)} AS net_revenue,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold,
           count(DISTINCT transaction_id) AS total_orders
    FROM staged_items WHERE sku IS NOT NULL GROUP BY shipping_city, sku QUALIFY product_rank <= 5"""

PRODUCT_PERFORMANCE = f"""
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(net_revenue) OVER best_first / nullif(sum(net_revenue) OVER (), 0)
               AS cumulative_share
    FROM (SELECT sku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold,
                 CAST(coalesce(sum(quantity) FILTER (payment_status = 'REFUNDED'), 0) AS BIGINT)
                     AS items_refunded,
                 {round_to_cents(NET_TOTAL)} AS net_revenue,
                 {round_to_cents(f"coalesce(sum({GROSS} * discount_applied), 0)")} AS discount_given
          FROM staged_items WHERE sku IS NOT NULL GROUP BY 1)
    WINDOW best_first AS (ORDER BY net_revenue DESC, sku)"""

DISCOUNT_RESPONSE = """
    SELECT sku, count(*) AS line_count,
           round(regr_intercept(quantity, discount_applied), 8) AS base_quantity,
           round(regr_slope(quantity, discount_applied), 8) AS discount_slope
    FROM staged_items WHERE sku IS NOT NULL AND discount_applied IS NOT NULL AND quantity > 0
    GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT discount_applied) > 1"""

PAYMENT_CONVERSION = f"""
    SELECT {_WEEK} AS week_start, payment.method AS payment_method, count(*) AS attempts,
           count(*) FILTER (payment.status = 'COMPLETED') AS completed,
           count(*) FILTER (payment.status = 'REFUNDED') AS refunded,
           count(*) FILTER (payment.status = 'FAILED') AS failed,
           attempts - completed - refunded - failed AS other_status,
           (completed + refunded) / attempts AS conversion_rate,
           {round_to_cents("coalesce(sum(value) FILTER (payment.status = 'FAILED'), 0)")}
               AS failed_gross_value
    FROM {LATEST_ORDERS} LEFT JOIN (
        SELECT _id, sum(abs({GROSS})) AS value
        FROM (SELECT _id, unnest(cart, recursive := true) FROM order_documents) GROUP BY 1
    ) USING (_id) GROUP BY 1, 2"""

_PAYMENT_ATTEMPTS = f"""(
    SELECT transaction_id, customer.customer_id AS customer_id, processed_at,
           payment.status AS status, [line.sku FOR line IN cart IF line.sku IS NOT NULL] AS skus
    FROM {LATEST_ORDERS} WHERE customer.customer_id IS NOT NULL AND processed_at IS NOT NULL)"""

PAYMENT_RECOVERIES = f"""
    SELECT failed.transaction_id, failed.customer_id, failed.processed_at AS failed_at,
           paid.transaction_id AS recovered_by, paid.processed_at AS recovered_at
    FROM (FROM {_PAYMENT_ATTEMPTS} WHERE status = 'FAILED') failed
    LEFT JOIN (FROM {_PAYMENT_ATTEMPTS} WHERE status IN {PAID_STATUSES}) paid
      ON paid.customer_id = failed.customer_id AND paid.processed_at > failed.processed_at
     AND paid.processed_at <= failed.processed_at + INTERVAL 24 HOUR
     AND list_has_any(paid.skus, failed.skus)
    QUALIFY row_number() OVER (PARTITION BY failed.transaction_id
                               ORDER BY paid.processed_at, paid.transaction_id) = 1"""

CHECKOUT_SESSIONS = f"""
    SELECT customer_id, min(processed_at) AS started_at, max(processed_at) AS ended_at,
           count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failed_attempts,
           last(status ORDER BY processed_at, transaction_id) AS final_status
    FROM (SELECT *, count(*) FILTER (processed_at > previous_at + INTERVAL 30 MINUTE)
                        OVER (PARTITION BY customer_id ORDER BY processed_at) AS session
          FROM (SELECT *, lag(processed_at) OVER (PARTITION BY customer_id ORDER BY processed_at)
                    AS previous_at
                FROM {_PAYMENT_ATTEMPTS}))
    GROUP BY customer_id, session"""
