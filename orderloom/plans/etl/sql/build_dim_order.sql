SELECT order_id, order_city, order_state, order_country, order_region, market, order_status, order_date,
       order_date_key
FROM ($export_lines)
QUALIFY export_row = min(export_row) OVER (PARTITION BY order_id)
