WITH days AS (
    FROM dim_date WHERE length(month_name) BETWEEN 1 AND 12 AND length(day_of_week) BETWEEN 1 AND 10
), categories AS (
    FROM dim_category WHERE length(category_name) BETWEEN 1 AND 100
), departments AS (
    FROM dim_department WHERE length(department_name) BETWEEN 1 AND 100
), customers AS (
    FROM dim_customer
    WHERE (length(customer_segment) > 30 OR length(customer_city) > 100 OR length(customer_state) > 30
           OR length(customer_country) > 50) IS NOT TRUE
), products AS (
    FROM dim_product
    WHERE (length(product_name) > 200) IS NOT TRUE
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
), loaded_orders AS (
    FROM dim_order
    WHERE (length(order_city) > 100 OR length(order_state) > 100 OR length(order_country) > 100
           OR length(order_region) > 50 OR length(market) > 30 OR length(order_status) > 30) IS NOT TRUE
      AND (order_date_key IS NULL OR order_date_key IN (SELECT date_key FROM days))
), unambiguous AS (
    FROM (SELECT DISTINCT * REPLACE (nullif(payment_type, '') AS payment_type,
                                     nullif(shipping_mode, '') AS shipping_mode,
                                     nullif(delivery_status, '') AS delivery_status)
          FROM fact_order_items)
    QUALIFY count(*) OVER (PARTITION BY order_item_id) = 1
), lines AS (
    FROM unambiguous
    WHERE (length(payment_type) > 20 OR length(shipping_mode) > 30 OR length(delivery_status) > 30) IS NOT TRUE
      AND (order_id IS NULL OR order_id IN (SELECT order_id FROM loaded_orders))
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
      AND (product_card_id IS NULL OR product_card_id IN (SELECT product_card_id FROM products))
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments))
      AND (order_date_key IS NULL OR order_date_key IN (SELECT date_key FROM days))
      AND (shipping_date_key IS NULL OR shipping_date_key IN (SELECT date_key FROM days))
), counts (table_name, source_rows, loaded_rows) AS (
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(*) FROM days
    UNION ALL SELECT 'dim_category', (SELECT count(*) FROM dim_category), count(*) FROM categories
    UNION ALL SELECT 'dim_department', (SELECT count(*) FROM dim_department), count(*) FROM departments
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*) FROM customers
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(*) FROM products
    UNION ALL SELECT 'dim_order', (SELECT count(*) FROM dim_order), count(*) FROM loaded_orders
    UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items), count(*) FROM lines
)
SELECT *,
       source_rows - loaded_rows AS rejected_rows,
       if(table_name = 'fact_order_items', (SELECT sum(sales) FROM lines), NULL)::DOUBLE AS loaded_sales
FROM counts
