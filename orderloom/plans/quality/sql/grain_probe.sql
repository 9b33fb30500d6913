WITH probes (grain, column_name) AS (
    SELECT 'order_id', unnest(['order_profit_per_order', 'order_date', 'order_status', 'market', 'shipping_mode',
                               'delivery_status', 'customer_id'])
    UNION ALL
    SELECT 'customer_id', unnest(['sales_per_customer', 'customer_segment', 'customer_city', 'customer_zipcode'])
    UNION ALL
    SELECT 'product_card_id', unnest(['product_name', 'product_price', 'category_id'])
), as_json AS (
    -- Adding 0 makes the two zeros of a double one value.
    SELECT to_json(comparable) AS cells
    FROM (SELECT * REPLACE (nullif(order_profit_per_order, 'NaN') + 0.0::DOUBLE AS order_profit_per_order,
                            nullif(sales_per_customer, 'NaN') + 0.0::DOUBLE AS sales_per_customer,
                            nullif(customer_zipcode, 'NaN') + 0.0::DOUBLE AS customer_zipcode,
                            nullif(product_price, 'NaN') + 0.0::DOUBLE AS product_price)
          FROM order_export) AS comparable
), per_entity AS (
    SELECT grain, column_name, cells ->> grain AS entity, count(DISTINCT cells ->> column_name) AS variants
    FROM (SELECT cells, unnest((SELECT list(probes) FROM probes), recursive := true) FROM as_json)
    GROUP BY ALL
)
SELECT grain,
       column_name,
       count(entity) AS entities,
       count(entity) FILTER (variants > 1) AS varying_entities,
       varying_entities = 0 AS is_constant
FROM probes LEFT JOIN per_entity USING (grain, column_name)
GROUP BY grain, column_name
