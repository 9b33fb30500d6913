SELECT department_name, year::INTEGER AS year, $order_date_measures
FROM ($star_lines)
GROUP BY 1, 2
