SELECT discount_band,
       count(*) AS order_lines,
       round((1000 * sum(order_item_profit))::HUGEINT // count(order_item_profit), -1) / 1000 AS avg_profit_per_line,
       round(10000 * count(*) FILTER (losing) // count(*), -1) / 100 AS pct_lines_at_loss
FROM ($fact_lines)
GROUP BY ALL
