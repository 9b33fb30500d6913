SELECT order_id, market, order_status,
       count(*) AS order_lines,
       count(DISTINCT product_card_id) AS products,
       count(*) FILTER (late) AS late_deliveries,
       sum(sales_or_0)::DOUBLE AS order_value,
       sum(profit_or_0)::DOUBLE AS order_profit,
       sum(late_sales)::DOUBLE AS revenue_at_risk
FROM ($star_lines)
WHERE order_id IS NOT NULL
GROUP BY ALL
