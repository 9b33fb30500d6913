WITH repeated AS (
    SELECT order_item_id, to_json(fact_order_items) AS line
    FROM fact_order_items
    QUALIFY count(*) OVER (PARTITION BY order_item_id) > 1
), grouped AS (
    SELECT order_item_id, count(*) AS copies, list(DISTINCT line) AS lines FROM repeated GROUP BY ALL
)
SELECT order_item_id,
       copies,
       len(lines) AS versions,
       coalesce(array_to_string(
           [name FOR name IN json_keys(lines[1]) IF list_unique([[line ->> name] FOR line IN lines]) > 1], ','
       ), '') AS differing_columns
FROM grouped
