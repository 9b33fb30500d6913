SELECT customer_segment,
       round(sum(sales))::DOUBLE AS total_sales,
       round(sum(if(late, sales, 0)))::DOUBLE AS sales_on_late_orders,
       round(10000 * count(*) FILTER (late) // count(*), -1) / 100 AS late_pct
FROM ($fact_lines)
JOIN dim_customer USING (customer_id)
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST
