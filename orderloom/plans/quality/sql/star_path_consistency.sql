WITH sides AS (
    SELECT unnest(['order_day', 'order_month', 'category']) AS check_name,
           unnest([line.order_date_key, own_day.year::INTEGER * 12 + own_day.month, line.category_id]) AS own,
           unnest([dim_order.order_date_key, order_day.year::INTEGER * 12 + order_day.month,
                   dim_product.category_id]) AS other,
           sales
    FROM fact_order_items AS line
    LEFT JOIN dim_order USING (order_id)
    LEFT JOIN dim_product USING (product_card_id)
    LEFT JOIN dim_date AS own_day ON own_day.date_key = line.order_date_key
    LEFT JOIN dim_date AS order_day ON order_day.date_key = dim_order.order_date_key
)
SELECT check_name,
       count(*) FILTER (own IS NOT NULL AND other IS NOT NULL) AS compared_lines,
       (SELECT count(*) FROM fact_order_items) - compared_lines AS skipped_lines,
       count(*) FILTER (own != other) AS mismatched_lines,
       coalesce(sum(sales) FILTER (own != other), 0)::DOUBLE AS mismatched_sales
FROM unnest(['order_day', 'order_month', 'category']) AS checks (check_name)
LEFT JOIN sides USING (check_name)
GROUP BY check_name
