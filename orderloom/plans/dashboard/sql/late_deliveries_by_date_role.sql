SELECT year::INTEGER AS year,
       month::INTEGER AS month,
       count(*) FILTER (by_order) AS lines_by_order_date,
       count(*) FILTER (by_order AND late) AS late_by_order_date,
       count(*) FILTER (NOT by_order) AS lines_by_ship_date,
       count(*) FILTER (NOT by_order AND late) AS late_by_ship_date
FROM (SELECT late, unnest([order_date_key, shipping_date_key]) AS date_key, unnest([true, false]) AS by_order
      FROM ($fact_lines))
LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
