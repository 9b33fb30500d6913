SELECT payment_type,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (order_status = 'SUSPECTED_FRAUD') AS fraud_orders,
       round(100000 * fraud_orders // orders, -1) / 1000 AS fraud_rate_pct
FROM ($ordered_lines)
GROUP BY payment_type
