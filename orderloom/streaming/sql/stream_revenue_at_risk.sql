SELECT if(known.customer_id IS NULL, line.customer_segment, known.customer_segment) AS customer_segment,
       count(*) AS order_lines,
       count(*) - count(known.customer_id) AS unknown_customer_lines,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(sales) FILTER (delivery_status = 'Late delivery'), 0)::DOUBLE AS revenue_at_risk
FROM ($latest_export_lines) AS line
LEFT JOIN dim_customer AS known ON known.customer_id = line.customer_id
GROUP BY 1
