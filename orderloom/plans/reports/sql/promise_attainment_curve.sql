SELECT DISTINCT
       shipping_mode,
       days_shipping_real::INTEGER AS promise_days,
       count(*) OVER (PARTITION BY shipping_mode, days_shipping_real) AS order_lines,
       count(*) OVER by_days AS lines_within,
       cume_dist() OVER by_days AS attained_share
FROM ($fact_lines)
WHERE days_shipping_real IS NOT NULL AND NOT canceled
WINDOW by_days AS (PARTITION BY shipping_mode ORDER BY days_shipping_real)
