WITH lines AS ($fact_lines)
SELECT own.*, late_deliveries, revenue_at_risk
FROM (SELECT shipping_mode, delivery_status, count(*) AS order_lines, sum(sales_or_0)::DOUBLE AS total_sales
      FROM lines GROUP BY ALL) AS own
JOIN (SELECT shipping_mode, count(*) FILTER (late) AS late_deliveries, sum(late_sales)::DOUBLE AS revenue_at_risk
      FROM lines GROUP BY ALL) AS whole_mode
  ON own.shipping_mode IS NOT DISTINCT FROM whole_mode.shipping_mode
