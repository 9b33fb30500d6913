SELECT order_status, status_bucket, count(DISTINCT order_id) AS orders, round(sum(sales))::DOUBLE AS order_value
FROM ($ordered_lines)
GROUP BY ALL
