SELECT 'v_delivery_by_shipping_mode' AS view_name, count(*) AS row_count, 6 AS column_count,
       coalesce(sum(order_lines), 0)::DOUBLE AS control_total
FROM ($view_delivery_by_shipping_mode)
UNION ALL SELECT 'v_monthly_delivery_trend', count(*), 5, coalesce(sum(order_lines), 0)
          FROM ($view_monthly_delivery_trend)
UNION ALL SELECT 'v_category_performance', count(*), 6, coalesce(sum(sales), 0) FROM ($view_category_performance)
UNION ALL SELECT 'v_order_settlement', count(*), 4, coalesce(sum(order_value), 0) FROM ($view_order_settlement)
UNION ALL SELECT 'v_payment_fraud', count(*), 4, coalesce(sum(orders), 0) FROM ($view_payment_fraud)
UNION ALL SELECT 'v_discount_impact', count(*), 4, coalesce(sum(order_lines), 0) FROM ($view_discount_impact)
