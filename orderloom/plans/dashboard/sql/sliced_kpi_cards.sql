SELECT order_lines, on_time_rate, total_sales, total_profit, net_margin, revenue_at_risk, loss_line_share
FROM (
    SELECT $order_date_measures
    FROM ($star_lines)
    WHERE year IN (2016, 2017)
      AND market IN ('Europe', 'LATAM')
      AND customer_segment IN ('Consumer', 'Corporate')
      AND shipping_mode IN ('First Class', 'Second Class')
      AND category_name != 'Free Samples'
)
