FROM ($export_lines)
WHERE order_item_id IS NOT NULL
QUALIFY export_row = max(export_row) OVER (PARTITION BY order_item_id)
