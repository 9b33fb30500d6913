SELECT store_latitude,
       store_longitude,
       count(*) AS order_lines,
       coalesce(sum(order_item_quantity), 0)::BIGINT AS sum_order_item_quantity,
       coalesce(sum(order_item_discount), 0)::DOUBLE AS sum_order_item_discount,
       coalesce(sum(sales), 0)::DOUBLE AS sum_sales,
       coalesce(sum(order_item_total), 0)::DOUBLE AS sum_order_item_total,
       coalesce(sum(order_item_profit), 0)::DOUBLE AS sum_order_item_profit,
       avg(order_item_product_price) AS avg_order_item_product_price,
       avg(days_shipping_real) AS avg_days_shipping_real,
       avg(days_shipping_scheduled) AS avg_days_shipping_scheduled,
       avg(late_delivery_risk) AS avg_late_delivery_risk,
       avg(order_item_discount_rate) AS avg_order_item_discount_rate,
       avg(order_item_profit_ratio) AS avg_order_item_profit_ratio
FROM fact_order_items
GROUP BY ALL
