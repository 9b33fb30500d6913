SELECT discount_band,
       count(*) FILTER (full_price_profit >= 0) AS lines_sunk_by_discount,
       count(*) FILTER (full_price_profit < 0) AS lines_losing_anyway,
       sum(-order_item_profit)::DOUBLE AS loss_amount,
       sum(greatest(-full_price_profit, 0))::DOUBLE AS loss_at_full_price
FROM (SELECT *, order_item_profit + coalesce(order_item_discount, 0) AS full_price_profit FROM ($fact_lines))
WHERE losing
GROUP BY ALL
