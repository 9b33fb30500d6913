SELECT days_shipping_real::INTEGER - days_shipping_scheduled AS gap_days,
       count(*) AS order_lines,
       count(*) / (SELECT count(*) FROM fact_order_items) AS line_share
FROM fact_order_items
GROUP BY 1
