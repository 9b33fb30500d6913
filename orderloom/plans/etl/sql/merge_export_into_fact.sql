WITH winners AS ($latest_export_lines)
SELECT order_item_id, order_id, customer_id, order_date_key, delivery_status, order_item_quantity,
       days_shipping_real, sales, order_item_profit, merge_action
FROM (
    SELECT *, 'kept' AS merge_action FROM fact_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL BY NAME
    SELECT *, 'updated' AS merge_action FROM winners SEMI JOIN fact_order_items USING (order_item_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS merge_action FROM winners ANTI JOIN fact_order_items USING (order_item_id)
)
