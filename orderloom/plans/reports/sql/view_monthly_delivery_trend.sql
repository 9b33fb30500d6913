SELECT year::INTEGER AS year,
       month::INTEGER AS month,
       count(*) AS order_lines,
       round(10000 * count(*) FILTER (late) // count(*), -1) / 100 AS late_rate_pct,
       round(sum(sales))::DOUBLE AS sales
FROM ($ordered_lines)
WHERE date_key IS NOT NULL
GROUP BY ALL
