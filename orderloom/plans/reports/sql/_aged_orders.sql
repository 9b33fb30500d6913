SELECT order_id, order_status, DATE '2018-01-31' - order_date::DATE AS age, sum(sales_or_0) AS value
FROM ($ordered_lines)
WHERE unsettled AND age >= 0
GROUP BY ALL
