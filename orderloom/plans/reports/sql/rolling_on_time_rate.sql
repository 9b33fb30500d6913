SELECT DISTINCT
       shipping_mode,
       full_date AS order_day,
       count(*) OVER (PARTITION BY shipping_mode, full_date) AS order_lines,
       count(*) OVER last_30_days AS lines_30d,
       count(*) FILTER (late) OVER last_30_days AS late_30d,
       1 - late_30d / lines_30d AS on_time_rate_30d
FROM ($fact_lines)
JOIN dim_date ON date_key = order_date_key
WINDOW last_30_days AS (PARTITION BY shipping_mode ORDER BY full_date RANGE INTERVAL 29 DAYS PRECEDING)
