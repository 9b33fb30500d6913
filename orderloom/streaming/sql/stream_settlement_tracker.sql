WITH latest AS (
    FROM ($export_lines)
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY export_row = max(export_row) OVER (PARTITION BY order_id, order_item_id)
), dim_order AS (
    SELECT order_status, order_date_key, sum(sales) OVER (PARTITION BY order_id) AS value
    FROM latest
    QUALIFY export_row = max(export_row) OVER (PARTITION BY order_id)
)
SELECT order_status, status_bucket, count(*) AS orders, coalesce(sum(value), 0)::DOUBLE AS order_value
FROM ($bucketed_orders)
GROUP BY ALL
