SELECT grouping(shipping_mode) = 1 AS is_total,
       shipping_mode,
       count(*) AS order_lines,
       count(*) FILTER (late) AS late_now,
       count(*) FILTER (NOT canceled AND days_shipping_real > new_promise) AS late_after,
       late_now / nullif(order_lines, 0) AS late_rate_now,
       late_after / nullif(order_lines, 0) AS late_rate_after
FROM (
    SELECT *,
           CASE shipping_mode WHEN 'First Class' THEN 2 WHEN 'Second Class' THEN 4 ELSE days_shipping_scheduled END
               AS new_promise
    FROM ($fact_lines)
)
GROUP BY ROLLUP (shipping_mode)
