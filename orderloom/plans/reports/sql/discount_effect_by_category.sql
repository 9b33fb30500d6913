WITH used AS (
    SELECT category_name, order_item_discount_rate::DOUBLE AS rate, order_item_profit, order_item_quantity
    FROM ($star_lines)
    WHERE rate BETWEEN 0 AND 1 AND order_item_profit IS NOT NULL AND order_item_quantity IS NOT NULL
)
SELECT category_name,
       count(*) AS order_lines,
       avg(rate) AS avg_discount_rate,
       if(count(DISTINCT rate) > 1, covar_pop(order_item_profit, rate) / var_pop(rate), NULL) AS profit_slope,
       if(count(DISTINCT rate) > 1, covar_pop(order_item_quantity, rate) / var_pop(rate), NULL) AS quantity_slope
FROM used
GROUP BY ALL
