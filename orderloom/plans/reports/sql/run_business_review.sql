WITH report_rows (report, label, key_columns, cells) AS (
    SELECT 'delivery_signals_overall', 'all', []::VARCHAR[], to_json(r) FROM ($delivery_signals_overall) AS r
    UNION ALL SELECT 'lateness_by_shipping_mode', shipping_mode, ['shipping_mode'], to_json(r)
              FROM ($lateness_by_shipping_mode) AS r
    UNION ALL SELECT 'monthly_late_rate_change', printf('%04d-%02d', year, month), ['year', 'month'], to_json(r)
              FROM ($monthly_late_rate_change) AS r
    UNION ALL SELECT 'segment_late_exposure', customer_segment, ['customer_segment'], to_json(r)
              FROM ($segment_late_exposure) AS r
    UNION ALL SELECT 'profit_headline', 'all', [], to_json(r) FROM ($profit_headline) AS r
    UNION ALL SELECT 'loss_making_product_count', 'all', [], to_json(r) FROM ($loss_making_product_count) AS r
    UNION ALL SELECT 'view_discount_impact', discount_band, ['discount_band'], to_json(r)
              FROM ($view_discount_impact) AS r
)
SELECT report, label, metric, (cells ->> metric)::DOUBLE AS metric_value
FROM (SELECT *, unnest(json_keys(cells)) AS metric FROM report_rows)
WHERE NOT list_contains(key_columns, metric)
