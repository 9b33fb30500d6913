SELECT CASE grouping(market, order_country) WHEN 0 THEN 'country' WHEN 1 THEN 'market' ELSE 'total' END AS row_level,
       market,
       order_country,
       count(*) AS order_lines,
       count(*) FILTER (late) AS late_deliveries,
       avg(late::INTEGER) AS late_rate
FROM ($star_lines)
GROUP BY ROLLUP (market, order_country)
