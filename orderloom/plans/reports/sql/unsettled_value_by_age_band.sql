SELECT order_status,
       CASE WHEN age > 365 THEN 'over 365 days' WHEN age > 90 THEN '91-365 days' WHEN age > 30 THEN '31-90 days'
            ELSE '0-30 days' END AS age_band,
       count(*) AS orders,
       sum(value)::DOUBLE AS order_value
FROM ($aged_orders)
GROUP BY ALL
