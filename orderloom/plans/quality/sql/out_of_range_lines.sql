SELECT order_item_id, order_id, 'negative_sales' AS rule_name, sales::DOUBLE AS bad_value
FROM fact_order_items WHERE sales < 0
UNION ALL
SELECT order_item_id, order_id, 'negative_quantity', order_item_quantity
FROM fact_order_items WHERE order_item_quantity < 0
UNION ALL
SELECT order_item_id, order_id, 'rate_out_of_bounds', order_item_discount_rate
FROM fact_order_items WHERE order_item_discount_rate NOT BETWEEN 0 AND 1
