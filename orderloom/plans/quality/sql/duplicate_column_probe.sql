WITH probes (column_name, compared_with, equal_rows) AS (
    SELECT 'benefit_per_order', 'order_profit_per_order', count(*) FROM order_export
    WHERE round_even(benefit_per_order, 2) = round_even(order_profit_per_order, 2) AND NOT isnan(benefit_per_order)
    UNION ALL
    SELECT 'product_category_id', 'category_id', count(*) FROM order_export WHERE product_category_id = category_id
    UNION ALL
    SELECT 'order_customer_id', 'customer_id', count(*) FROM order_export WHERE order_customer_id = customer_id
    UNION ALL
    SELECT 'sales_per_customer', 'sales', count(*) FROM order_export
    WHERE round_even(sales_per_customer, 2) = round_even(sales, 2) AND NOT isnan(sales)
)
SELECT *, (equal_share > 0.99) IS TRUE AS is_duplicate
FROM (SELECT *, equal_rows / (SELECT nullif(count(*), 0) FROM order_export) AS equal_share FROM probes)
