SELECT file_id, record_no, well_formed, order_item_id, order_id, customer_id, order_date, shipping_date,
       order_city, category_name, product_name, shipping_mode, days_for_shipping_real, order_item_quantity,
       written['sales'] AS sales,
       written['order_item_discount_rate'] AS order_item_discount_rate
FROM ($file_records)
