SELECT shipping_mode,
       count(*) AS order_lines,
       round(1000 * sum(days_shipping_scheduled) // count(days_shipping_scheduled), -1) / 1000 AS avg_promised_days,
       round(1000 * sum(days_shipping_real) // count(days_shipping_real), -1) / 1000 AS avg_actual_days,
       round(1000 * sum(gap) // count(gap), -1) / 1000 AS avg_delivery_gap_days,
       round(10000 * count(*) FILTER (late) // count(*), -1) / 100 AS late_rate_pct
FROM (SELECT *, days_shipping_real::INTEGER - days_shipping_scheduled AS gap FROM ($fact_lines))
GROUP BY ALL
