WITH lines AS ($export_lines),
winners AS ($latest_export_lines),
new_fact AS (FROM fact_order_items ANTI JOIN winners USING (order_item_id) UNION ALL BY NAME FROM winners),
new_orders AS (SELECT * EXCLUDE (merge_action) FROM ($merge_export_into_orders)),
new_dates AS (FROM dim_date UNION ALL FROM ($build_dim_date) ANTI JOIN dim_date USING (date_key)),
new_categories AS (
    FROM dim_category
    UNION ALL SELECT category_id, arg_min_null(category_name, export_row)
              FROM lines ANTI JOIN dim_category USING (category_id) WHERE category_id IS NOT NULL GROUP BY ALL
), figures (object_name, label, metric, value_before, value_after) AS (
    SELECT *, NULL::DOUBLE FROM ($view_figures)
    UNION ALL
    SELECT view_name, label, metric, NULL, metric_value
    FROM (
        WITH fact_order_items AS (
            SELECT order_id, category_id, payment_type, shipping_mode, delivery_status, sales, order_item_profit,
                   days_shipping_real, days_shipping_scheduled, order_item_discount_rate
            FROM new_fact
        ), dim_order AS (FROM new_orders), dim_date AS (FROM new_dates), dim_category AS (FROM new_categories)
        FROM ($view_figures)
    )
    UNION ALL SELECT table_name, 'all', 'row_count', rows_before, rows_after FROM ($add_new_dimension_members)
    UNION ALL SELECT 'dim_order', 'all', 'row_count', count(*), (SELECT count(*) FROM new_orders) FROM dim_order
    UNION ALL SELECT 'fact_order_items', 'all', 'row_count', count(*), (SELECT count(*) FROM new_fact)
              FROM fact_order_items
)
SELECT object_name, label, metric, max(value_before) AS value_before, max(value_after) AS value_after
FROM figures
GROUP BY ALL
