SELECT round(10000 * sum(late_delivery_risk) // nullif(count(late_delivery_risk), 0), -1) / 100 AS risk_flag_pct,
       round(10000 * count(*) FILTER (late) // nullif(count(*), 0), -1) / 100 AS status_late_pct,
       round(10000 * count(*) FILTER (days_shipping_real > days_shipping_scheduled) // nullif(count(*), 0), -1) / 100
           AS actual_over_promise_pct
FROM ($fact_lines)
