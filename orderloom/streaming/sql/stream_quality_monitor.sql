WITH checked AS (
    SELECT sent.exported_at::DATE AS export_day,
           list_count([sent.order_item_id, sent.order_id, sent.customer_id, sent.product_card_id, sent.category_id,
                       sent.department_id]) < 6 AS missing_id,
           typed.order_date IS NULL OR typed.shipping_date IS NULL AS bad_date,
           sent.sales < 0 OR sent.order_item_quantity < 0 AS negative,
           sent.order_item_discount_rate NOT BETWEEN 0 AND 1 AND NOT isnan(sent.order_item_discount_rate) AS bad_rate
    FROM order_export AS sent
    JOIN ($export_lines) AS typed USING (export_row)
)
SELECT export_day,
       count(*) AS export_rows,
       count(*) FILTER (missing_id) AS missing_id_rows,
       count(*) FILTER (bad_date) AS bad_date_rows,
       count(*) FILTER (negative) AS negative_rows,
       count(*) FILTER (bad_rate) AS bad_rate_rows,
       count(*) FILTER (missing_id OR bad_date OR negative OR bad_rate) AS quarantined_rows
FROM checked
GROUP BY ALL
