-- The lines whose order is known, with the calendar attributes of the order's date, if it has any.
FROM ($fact_lines)
JOIN ($bucketed_orders) USING (order_id)
LEFT JOIN dim_date ON date_key = ordered_on_key
