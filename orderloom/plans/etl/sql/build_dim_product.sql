SELECT product_card_id, product_name, product_price, product_status, category_id
FROM ($export_lines)
QUALIFY export_row = min(export_row) OVER (PARTITION BY product_card_id)
