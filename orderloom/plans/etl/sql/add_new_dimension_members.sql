WITH lines AS ($export_lines),
keys (table_name, stored, exported) AS (
    SELECT 'dim_customer', list(customer_id), (SELECT list(customer_id) FROM lines) FROM dim_customer
    UNION ALL SELECT 'dim_product', list(product_card_id), (SELECT list(product_card_id) FROM lines) FROM dim_product
    UNION ALL SELECT 'dim_category', list(category_id), (SELECT list(category_id) FROM lines) FROM dim_category
    UNION ALL SELECT 'dim_department', list(department_id), (SELECT list(department_id) FROM lines) FROM dim_department
    UNION ALL SELECT 'dim_date', list(date_key), (SELECT list(order_date_key) || list(shipping_date_key) FROM lines)
              FROM dim_date
)
SELECT table_name,
       len(coalesce(stored, [])) AS rows_before,
       list_unique(list_intersect(coalesce(stored, []), coalesce(exported, [])))::BIGINT AS known_keys,
       list_unique(coalesce(exported, []))::BIGINT - known_keys AS added_rows,
       rows_before + added_rows AS rows_after
FROM keys
