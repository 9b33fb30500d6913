SELECT customer_id, customer_segment, order_lines, total_orders, total_sales, revenue_at_risk, unsettled_value,
       avg_order_value, late_rate
FROM (SELECT customer_id, customer_segment, $order_date_measures FROM ($star_lines) GROUP BY 1, 2)
WHERE customer_id IS NOT NULL
