SELECT *, count(*) OVER (PARTITION BY table_name, member_id) = 1 AS key_is_unique
FROM (
    SELECT 'dim_category' AS table_name, category_id AS member_id, category_name AS member_name FROM order_export
    UNION
    SELECT 'dim_department', department_id, department_name FROM order_export
)
