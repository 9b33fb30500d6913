WITH scopes AS (
    SELECT 'all_lines' AS data_scope, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
           sum(sales) AS sales, sum(order_item_profit) AS profit, avg(late::INTEGER) AS late_rate
    FROM ($fact_lines)
    UNION ALL
    SELECT 'clean_window', count(*), count(DISTINCT order_id), sum(sales), sum(order_item_profit), avg(late::INTEGER)
    FROM ($ordered_lines)
    WHERE full_date BETWEEN DATE '2015-01-01' AND DATE '2017-09-30'
)
SELECT data_scope, order_lines, orders,
       coalesce(sales, 0)::DOUBLE AS total_sales,
       coalesce(profit, 0)::DOUBLE AS total_profit,
       total_profit / nullif(total_sales, 0) AS net_margin,
       late_rate
FROM scopes
