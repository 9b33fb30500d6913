WITH products AS (SELECT sum(profit_or_0) < 0 AS loses FROM ($fact_lines) GROUP BY product_card_id)
SELECT count(*) FILTER (loses) AS loss_making_products, count(*) AS total_products FROM products
