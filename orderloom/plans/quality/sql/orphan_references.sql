SELECT 'fact_order_items' AS source_table, source_column, missing_key, count(*) AS row_count,
       coalesce(sum(sales), 0)::DOUBLE AS affected_sales
FROM ($fact_orphans) GROUP BY ALL
UNION ALL
SELECT 'dim_product', 'category_id', category_id, count(*), NULL
FROM dim_product ANTI JOIN dim_category USING (category_id) GROUP BY ALL
UNION ALL
SELECT 'dim_order', 'order_date_key', order_date_key, count(*), NULL
FROM dim_order ANTI JOIN dim_date ON date_key = order_date_key GROUP BY ALL
