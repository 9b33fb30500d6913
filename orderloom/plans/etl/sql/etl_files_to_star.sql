WITH lines AS (FROM ($file_records) WHERE well_formed)
SELECT 'fact_order_items' AS table_name, count(*) AS row_count, 24 AS column_count,
       count(*) - count(DISTINCT [order_item_id]) AS duplicate_keys, NULL::BIGINT AS orphan_references
FROM lines
UNION ALL SELECT 'dim_customer', count(DISTINCT [customer_id]), 6, 0, 0 FROM lines
UNION ALL SELECT 'dim_product', count(DISTINCT [product_card_id]), 5, 0, 0 FROM lines
UNION ALL SELECT 'dim_order', count(DISTINCT [order_id]), 9, 0, 0 FROM lines
UNION ALL SELECT 'dim_category', count(*), 2, count(*) - count(DISTINCT [category_id]), 0
          FROM (SELECT DISTINCT category_id, category_name FROM lines)
UNION ALL SELECT 'dim_department', count(*), 2, count(*) - count(DISTINCT [department_id]), 0
          FROM (SELECT DISTINCT department_id, department_name FROM lines)
UNION ALL SELECT 'dim_date', count(DISTINCT date_key), 9, 0, count(*) - count(date_key)
          FROM (SELECT unnest([order_date_key, shipping_date_key]) AS date_key FROM lines)
