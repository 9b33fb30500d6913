SELECT year::INTEGER AS order_year,
       count(*) AS order_lines,
       count(DISTINCT order_item_id) AS line_ids,
       sum(sales_or_0)::DOUBLE AS total_sales,
       sum(profit_or_0)::DOUBLE AS total_profit
FROM ($star_lines)
GROUP BY ALL
