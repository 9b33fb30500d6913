-- One row per fact row and reference that leads nowhere.
SELECT 'dim_order' AS target, 'order_id' AS source_column, order_id AS missing_key, sales
FROM fact_order_items ANTI JOIN dim_order USING (order_id)
UNION ALL SELECT 'dim_customer', 'customer_id', customer_id, sales
          FROM fact_order_items ANTI JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'dim_product', 'product_card_id', product_card_id, sales
          FROM fact_order_items ANTI JOIN dim_product USING (product_card_id)
UNION ALL SELECT 'dim_category', 'category_id', category_id, sales
          FROM fact_order_items ANTI JOIN dim_category USING (category_id)
UNION ALL SELECT 'dim_department', 'department_id', department_id, sales
          FROM fact_order_items ANTI JOIN dim_department USING (department_id)
UNION ALL SELECT 'dim_date', 'order_date_key', order_date_key, sales
          FROM fact_order_items ANTI JOIN dim_date ON date_key = order_date_key
UNION ALL SELECT 'dim_date', 'shipping_date_key', shipping_date_key, sales
          FROM fact_order_items ANTI JOIN dim_date ON date_key = shipping_date_key
