SELECT concat_ws(',', if(grouping(year) = 0, 'year', NULL),
                      if(grouping(market) = 0, 'market', NULL),
                      if(grouping(customer_segment) = 0, 'customer_segment', NULL),
                      if(grouping(shipping_mode) = 0, 'shipping_mode', NULL),
                      if(grouping(category_name) = 0, 'category_name', NULL)) AS sliced_by,
       year::INTEGER AS year, market, customer_segment, shipping_mode, category_name,
       count(*) AS order_lines,
       count(DISTINCT [order_id]) AS total_orders,
       count(*) FILTER (late) AS late_deliveries,
       count(*) FILTER (losing) AS lines_at_loss,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(order_item_profit), 0)::DOUBLE AS total_profit,
       coalesce(sum(late_sales), 0)::DOUBLE AS revenue_at_risk
FROM ($star_lines)
GROUP BY CUBE (year, market, customer_segment, shipping_mode, category_name)
