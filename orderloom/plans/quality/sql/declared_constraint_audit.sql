WITH rules (table_name, column_name, declared_length) AS (
    SELECT 'dim_date', unnest(['full_date', 'year', 'quarter', 'month', 'month_name', 'day', 'day_of_week',
                               'is_weekend']), NULL
    UNION ALL SELECT 'dim_date', unnest(['month_name', 'day_of_week']), unnest([12, 10])
    UNION ALL SELECT 'dim_category', 'category_name', unnest([NULL, 100])
    UNION ALL SELECT 'dim_department', 'department_name', unnest([NULL, 100])
    UNION ALL SELECT 'dim_customer', unnest(['customer_segment', 'customer_city', 'customer_state',
                                             'customer_country']), unnest([30, 100, 30, 50])
    UNION ALL SELECT 'dim_product', 'product_name', 200
    UNION ALL SELECT 'dim_order', unnest(['order_city', 'order_state', 'order_country', 'order_region', 'market',
                                          'order_status']), unnest([100, 100, 100, 50, 30, 30])
    UNION ALL SELECT 'fact_order_items', unnest(['payment_type', 'shipping_mode', 'delivery_status']),
                     unnest([20, 30, 30])
), table_rows (table_name, cells) AS (
    SELECT 'dim_date', to_json(dim_date) FROM dim_date
    UNION ALL SELECT 'dim_category', to_json(dim_category) FROM dim_category
    UNION ALL SELECT 'dim_department', to_json(dim_department) FROM dim_department
    UNION ALL SELECT 'dim_customer', to_json(dim_customer) FROM dim_customer
    UNION ALL SELECT 'dim_product', to_json(dim_product) FROM dim_product
    UNION ALL SELECT 'dim_order', to_json(dim_order) FROM dim_order
    UNION ALL SELECT 'fact_order_items', to_json(fact_order_items) FROM fact_order_items
)
SELECT table_name,
       column_name,
       if(declared_length IS NULL, 'not_null', 'max_length') AS rule_name,
       declared_length,
       max(length(cells ->> column_name)) FILTER (declared_length IS NOT NULL)::INTEGER AS longest,
       count(cells) FILTER (if(declared_length IS NULL, (cells ->> column_name) IS NULL,
                               length(cells ->> column_name) > declared_length)) AS violations,
       violations = 0 AS passed
FROM rules LEFT JOIN table_rows USING (table_name)
GROUP BY table_name, column_name, declared_length
