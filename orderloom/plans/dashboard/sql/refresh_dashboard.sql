WITH placed AS (
    SELECT *,
           unnest(['cards', 'shipping_mode', 'month', 'customer_segment', 'discount_band']) AS visual,
           unnest(['all', shipping_mode, printf('%04d-%02d', year, month), customer_segment, discount_band]) AS label
    FROM ($star_lines)
), figures AS (
    SELECT visual, label, $order_date_measures FROM placed WHERE visual != 'cards' GROUP BY 1, 2
    UNION ALL
    SELECT 'cards', 'all', $order_date_measures FROM placed WHERE visual = 'cards'
)
SELECT visual, label, measure_name, measure_value
FROM figures
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE (visual, label))))
WHERE list_contains(
    CASE visual
        WHEN 'cards' THEN ['on_time_rate', 'total_sales', 'total_profit', 'net_margin', 'revenue_at_risk',
                           'loss_line_share']
        WHEN 'shipping_mode' THEN ['late_rate', 'avg_promised_days', 'avg_actual_days']
        WHEN 'month' THEN ['late_rate']
        WHEN 'customer_segment' THEN ['revenue_at_risk']
        WHEN 'discount_band' THEN ['avg_profit_per_line']
    END,
    measure_name)
