SELECT is_total, category_name, order_lines, total_orders, total_sales, total_profit, net_margin, avg_order_value,
       late_rate
FROM (
    SELECT grouping(category_name) = 1 AS is_total, category_name, $order_date_measures
    FROM ($star_lines)
    GROUP BY ROLLUP (category_name)
)
