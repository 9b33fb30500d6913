WITH levels AS (
    SELECT *, (row_number() OVER (ORDER BY feature, encode(level) NULLS LAST) - 1)::INTEGER AS place
    FROM (SELECT DISTINCT unnest([1, 2, 3, 4]) AS feature,
                          unnest([shipping_mode, market, customer_segment, category_name]) AS level
          FROM ($star_lines))
)
SELECT export_row,
       (SELECT count(*) + 4 FROM levels)::INTEGER AS vector_size,
       (SELECT place FROM levels WHERE feature = 1 AND level IS NOT DISTINCT FROM shipping_mode)
           AS shipping_mode_position,
       (SELECT place FROM levels WHERE feature = 2 AND level IS NOT DISTINCT FROM market) AS market_position,
       (SELECT place FROM levels WHERE feature = 3 AND level IS NOT DISTINCT FROM customer_segment)
           AS customer_segment_position,
       (SELECT place FROM levels WHERE feature = 4 AND level IS NOT DISTINCT FROM category_name)
           AS category_name_position,
       coalesce(days_for_shipment_scheduled, 0)::DOUBLE AS promised_days,
       coalesce(order_item_quantity, 0)::DOUBLE AS quantity,
       if(isfinite(order_item_discount_rate), order_item_discount_rate, 0) AS discount_rate,
       if(isfinite(order_item_product_price), order_item_product_price, 0) AS unit_price
FROM order_export
