SELECT raw_header,
       $column_name AS column_name,
       CASE WHEN column_name IN ('customer_email', 'customer_fname', 'customer_lname', 'customer_password',
                                 'customer_street') THEN 'personal'
            WHEN column_name IN ('product_description', 'order_zipcode', 'product_image') THEN 'dead'
            WHEN column_name IN ('benefit_per_order', 'product_category_id', 'order_customer_id') THEN 'duplicate'
            WHEN column_name = 'sales_per_customer' THEN 'probed'
            ELSE 'kept' END AS fate,
       count(DISTINCT file_id) AS file_count
FROM (SELECT file_id, unnest(fields) AS raw_header FROM ($file_lines) WHERE record_no = 0)
GROUP BY raw_header
