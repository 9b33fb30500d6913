-- Every line with the attributes that its own keys lead to, null where they lead nowhere.
FROM ($fact_lines)
LEFT JOIN ($bucketed_orders) USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_category USING (category_id)
LEFT JOIN dim_department USING (department_id)
LEFT JOIN dim_date ON date_key = order_date_key
