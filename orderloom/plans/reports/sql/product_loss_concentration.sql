WITH products AS (
    SELECT product_card_id,
           product_name,
           sum(profit_or_0)::DOUBLE AS net_profit,
           count(*) FILTER (losing) AS lines_at_loss,
           sum(greatest(-profit_or_0, 0)) AS loss
    FROM ($fact_lines)
    LEFT JOIN dim_product USING (product_card_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (loss),
       loss::DOUBLE AS loss_amount,
       row_number() OVER worst_first AS loss_rank,
       sum(loss) OVER worst_first / nullif(sum(loss) OVER (), 0) AS cumulative_loss_share
FROM products
WINDOW worst_first AS (ORDER BY loss DESC, product_card_id NULLS LAST)
