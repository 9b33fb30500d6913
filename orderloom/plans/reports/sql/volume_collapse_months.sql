SELECT year::INTEGER AS year,
       month::INTEGER AS month,
       count(DISTINCT order_id) AS orders,
       lag(count(DISTINCT order_id)) OVER (ORDER BY year, month) AS prev_orders,
       orders / prev_orders AS volume_ratio,
       (volume_ratio < 0.5) IS TRUE AS collapsed,
       avg(late::INTEGER) AS late_rate,
       sum(sales_or_0) / orders AS avg_order_value
FROM ($ordered_lines)
WHERE date_key IS NOT NULL
GROUP BY year, month
