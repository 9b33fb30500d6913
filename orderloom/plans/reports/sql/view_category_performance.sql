WITH names AS (
    SELECT category_name,
           (100 * sum(sales))::HUGEINT AS sales_cents,
           (100 * sum(order_item_profit))::HUGEINT AS profit_cents,
           count(DISTINCT order_id) AS orders,
           round(10000 * count(*) FILTER (late) // count(*), -1) / 100 AS late_rate_pct
    FROM ($fact_lines)
    JOIN dim_category USING (category_id)
    GROUP BY ALL
)
SELECT category_name,
       round(sales_cents, -2) / 100 AS sales,
       round(profit_cents, -2) / 100 AS profit,
       round(10000 * profit_cents // nullif(sales_cents, 0), -1) / 100 AS net_margin_pct,
       round(sales_cents // nullif(orders, 0), -2) / 100 AS avg_order_value,
       late_rate_pct
FROM names
