SELECT shipping_mode,
       count(*) AS lines,
       round(100 * sum(days_shipping_scheduled) // count(days_shipping_scheduled), -1) / 100 AS promised_days,
       round(100 * sum(days_shipping_real) // count(days_shipping_real), -1) / 100 AS actual_days,
       round(10000 * count(*) FILTER (late) // count(*), -1) / 100 AS late_pct
FROM ($fact_lines)
GROUP BY ALL
ORDER BY late_pct DESC
