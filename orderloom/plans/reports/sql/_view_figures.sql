-- One row per view, view row and numeric column that is not its key.
WITH view_rows (view_name, label, other_columns, cells) AS (
    SELECT 'v_delivery_by_shipping_mode', shipping_mode, ['shipping_mode'], to_json(r)
    FROM ($view_delivery_by_shipping_mode) AS r
    UNION ALL SELECT 'v_monthly_delivery_trend', printf('%04d-%02d', year, month), ['year', 'month'], to_json(r)
              FROM ($view_monthly_delivery_trend) AS r
    UNION ALL SELECT 'v_category_performance', category_name, ['category_name'], to_json(r)
              FROM ($view_category_performance) AS r
    UNION ALL SELECT 'v_order_settlement', order_status, ['order_status', 'status_bucket'], to_json(r)
              FROM ($view_order_settlement) AS r
    UNION ALL SELECT 'v_payment_fraud', payment_type, ['payment_type'], to_json(r) FROM ($view_payment_fraud) AS r
    UNION ALL SELECT 'v_discount_impact', discount_band, ['discount_band'], to_json(r) FROM ($view_discount_impact) AS r
)
SELECT view_name, label, metric, (cells ->> metric)::DOUBLE AS metric_value
FROM (SELECT *, unnest(json_keys(cells)) AS metric FROM view_rows)
WHERE NOT list_contains(other_columns, metric)
