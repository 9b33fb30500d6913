WITH winners AS (
    SELECT order_id, order_city, order_state, order_country, order_region, market, order_status, order_date,
           order_date_key
    FROM ($export_lines)
    WHERE order_id IS NOT NULL
    QUALIFY export_row = max(export_row) OVER (PARTITION BY order_id)
), changes AS (
    FROM winners EXCEPT FROM dim_order
)
SELECT *, 'kept' AS merge_action FROM dim_order ANTI JOIN changes USING (order_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN dim_order USING (order_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN dim_order USING (order_id)
