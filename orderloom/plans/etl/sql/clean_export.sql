WITH probe AS (
    SELECT count(*) FILTER (round_even(sales_per_customer, 2) = round_even(sales, 2) AND NOT isnan(sales))
               / count(*) > 0.99 AS only_repeats
    FROM order_export
)
SELECT export_row, order_item_id, order_date, shipping_date, order_date_key, shipping_date_key, customer_zipcode,
       if((FROM probe), NULL, sales_per_customer) AS sales_per_customer
FROM ($export_lines)
