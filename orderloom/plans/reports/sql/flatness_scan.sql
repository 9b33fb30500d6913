WITH members AS (
    SELECT dimension_name,
           member_name,
           count(*) AS order_lines,
           avg(late::INTEGER) AS late_rate,
           sum(profit_or_0) / nullif(sum(sales_or_0), 0) AS net_margin,
           avg(order_item_discount_rate) AS avg_discount_rate
    FROM ($star_lines)
    UNPIVOT INCLUDE NULLS (member_name FOR dimension_name IN (market, customer_segment, category_name, day_of_week))
    GROUP BY ALL
), spreads AS (
    SELECT dimension_name,
           max(late_rate) - min(late_rate) AS late_rate_spread,
           max(net_margin) - min(net_margin) AS net_margin_spread,
           max(avg_discount_rate) - min(avg_discount_rate) AS discount_rate_spread
    FROM members
    WHERE member_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM members LEFT JOIN spreads USING (dimension_name)
