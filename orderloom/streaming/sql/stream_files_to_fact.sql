SELECT order_date_key,
       count(*) AS order_lines,
       count(*) FILTER (delivery_status = 'Late delivery') AS late_lines,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales
FROM ($file_records)
WHERE well_formed AND file_id IN (SELECT max(file_id) FROM export_files GROUP BY content)
GROUP BY ALL
