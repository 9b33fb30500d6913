SELECT 'fact_order_items' AS table_name, count(*) AS row_count, 24 AS column_count,
       count(*) - count(DISTINCT order_item_id) AS duplicate_keys
FROM fact_order_items
UNION ALL SELECT 'dim_order', count(*), 9, count(*) - count(DISTINCT order_id) FROM dim_order
UNION ALL SELECT 'dim_customer', count(*), 6, count(*) - count(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 5, count(*) - count(DISTINCT product_card_id) FROM dim_product
UNION ALL SELECT 'dim_category', count(*), 2, count(*) - count(DISTINCT category_id) FROM dim_category
UNION ALL SELECT 'dim_department', count(*), 2, count(*) - count(DISTINCT department_id) FROM dim_department
UNION ALL SELECT 'dim_date', count(*), 9, count(*) - count(DISTINCT date_key) FROM dim_date
