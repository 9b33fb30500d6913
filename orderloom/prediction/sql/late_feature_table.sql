SELECT order_item_id, order_id, shipping_mode,
       days_shipping_scheduled::INTEGER AS days_shipping_scheduled,
       market, customer_segment, category_name, order_item_quantity,
       order_item_discount_rate::DOUBLE AS order_item_discount_rate,
       order_item_product_price::DOUBLE AS order_item_product_price,
       late::INTEGER AS is_late
FROM ($star_lines)
