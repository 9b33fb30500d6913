WITH sound AS (
    SELECT *, first(order_date) OVER (PARTITION BY order_id ORDER BY export_row) AS ordered_at
    FROM ($latest_export_lines)
    WHERE COLUMNS(['order_id', 'customer_id', 'product_card_id', 'category_id', 'department_id', 'order_date',
                   'shipping_date']) IS NOT NULL
      AND (sales < 0 OR order_item_quantity < 0 OR order_item_discount_rate NOT BETWEEN 0 AND 1) IS NOT TRUE
)
SELECT year(ordered_at)::INTEGER AS year,
       month(ordered_at)::INTEGER AS month,
       count(*) AS order_lines,
       round(10000 * count(*) FILTER (delivery_status = 'Late delivery') // count(*), -1) / 100 AS late_rate_pct,
       round(sum(sales))::DOUBLE AS sales
FROM sound
GROUP BY ALL
