WITH checks (check_name, subject, violations) AS (
    SELECT 'primary_key', table_name, duplicate_keys FROM ($table_sizes)
    UNION ALL
    SELECT 'foreign_key', name, (SELECT count(*) FROM ($fact_orphans) WHERE source_column = name)
    FROM unnest(['order_id', 'customer_id', 'product_card_id', 'category_id', 'department_id', 'order_date_key',
                 'shipping_date_key']) AS names (name)
    UNION ALL
    SELECT 'personal_data', 'all_tables', count(*)
    FROM information_schema.columns SEMI JOIN ($table_sizes) USING (table_name)
    WHERE column_name IN ('customer_email', 'customer_fname', 'customer_lname', 'customer_password', 'customer_street')
    UNION ALL
    SELECT 'negative_value', 'sales', count(*) FROM fact_order_items WHERE sales < 0
    UNION ALL
    SELECT 'negative_value', 'order_item_quantity', count(*) FROM fact_order_items WHERE order_item_quantity < 0
    UNION ALL
    SELECT 'rate_bounds', 'order_item_discount_rate', count(*)
    FROM fact_order_items WHERE order_item_discount_rate NOT BETWEEN 0 AND 1
)
SELECT *, violations = 0 AS passed FROM checks
