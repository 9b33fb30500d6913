SELECT order_status,
       count(*) AS orders,
       sum(value)::DOUBLE AS order_value,
       list(age ORDER BY age)[(count(*) + 1) // 2]::INTEGER AS median_age_days,
       list(age ORDER BY age)[(9 * count(*) + 9) // 10]::INTEGER AS p90_age_days,
       max(age)::INTEGER AS max_age_days,
       sum(age::INTEGER * value) / nullif(sum(value), 0) AS value_weighted_age_days
FROM ($aged_orders)
GROUP BY order_status
