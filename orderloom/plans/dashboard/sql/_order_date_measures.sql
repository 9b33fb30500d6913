count(*) AS order_lines,
count(*) FILTER (late) AS late_deliveries,
count(*) FILTER (losing) AS lines_at_loss,
count(DISTINCT [order_id]) AS total_orders,
count(DISTINCT order_id) FILTER (order_status = 'SUSPECTED_FRAUD') AS fraud_orders,
coalesce(sum(sales), 0)::DOUBLE AS total_sales,
coalesce(sum(order_item_profit), 0)::DOUBLE AS total_profit,
coalesce(sum(order_item_discount), 0)::DOUBLE AS total_discount,
coalesce(sum(sales) FILTER (late), 0)::DOUBLE AS revenue_at_risk,
coalesce(sum(sales) FILTER (unsettled), 0)::DOUBLE AS unsettled_value,
late_deliveries / nullif(order_lines, 0) AS late_rate,
lines_at_loss / nullif(order_lines, 0) AS loss_line_share,
total_profit / nullif(order_lines, 0) AS avg_profit_per_line,
total_profit / nullif(total_sales, 0) AS net_margin,
revenue_at_risk / nullif(total_sales, 0) AS revenue_at_risk_share,
fraud_orders / nullif(total_orders, 0) AS fraud_rate,
total_sales / nullif(total_orders, 0) AS avg_order_value,
1 - late_rate AS on_time_rate,
avg(days_shipping_scheduled) AS avg_promised_days,
avg(days_shipping_real) AS avg_actual_days,
avg(order_item_discount_rate) AS avg_discount_rate,
avg_actual_days - avg_promised_days AS delivery_gap_days
