SELECT (late_delivery_risk = 1) IS TRUE AS flag_late,
       late AS status_late,
       (days_shipping_real > days_shipping_scheduled) IS TRUE AS days_late,
       count(*) AS order_lines,
       count(*) / (SELECT count(*) FROM fact_order_items) AS line_share,
       count(*) FILTER (canceled) AS canceled_lines,
       flag_late::INTEGER + status_late::INTEGER + days_late::INTEGER IN (0, 3) AS signals_agree
FROM ($fact_lines)
GROUP BY 1, 2, 3
