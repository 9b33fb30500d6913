SELECT round(sum(sales))::DOUBLE AS total_sales,
       round(sum(order_item_profit))::DOUBLE AS total_profit,
       round((1000000 * sum(order_item_profit))::HUGEINT // nullif((100 * sum(sales))::HUGEINT, 0), -1) / 100
           AS net_margin_pct,
       round(10000 * count(*) FILTER (losing) // nullif(count(*), 0), -1) / 100 AS pct_lines_at_loss
FROM ($fact_lines)
