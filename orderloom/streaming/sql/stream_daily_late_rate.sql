SELECT order_date::DATE AS order_day,
       shipping_mode,
       count(*) AS order_lines,
       count(*) FILTER (delivery_status = 'Late delivery') AS late_lines,
       late_lines / order_lines AS late_rate
FROM ($latest_export_lines)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
