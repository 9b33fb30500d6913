SELECT payment_type,
       count(DISTINCT order_id) FILTER (order_status = 'SUSPECTED_FRAUD') AS flagged_orders,
       sum(if(order_status = 'SUSPECTED_FRAUD', sales_or_0, 0))::DOUBLE AS flagged_value,
       sum(if(order_status = 'PAYMENT_REVIEW', sales_or_0, 0))::DOUBLE AS value_in_review,
       (flagged_value + value_in_review) / nullif(sum(sales), 0) AS held_share_of_sales,
       flagged_orders / nullif(sum(flagged_orders) OVER (), 0) AS share_of_all_flags
FROM ($ordered_lines)
GROUP BY payment_type
