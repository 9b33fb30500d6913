SELECT customer_id, customer_segment, customer_city, customer_state, customer_country, customer_zipcode
FROM ($export_lines)
QUALIFY export_row = min(export_row) OVER (PARTITION BY customer_id)
