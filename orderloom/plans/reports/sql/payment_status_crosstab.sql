SELECT payment_type,
       count(*) FILTER (order_status = 'COMPLETE') AS complete,
       count(*) FILTER (order_status = 'CLOSED') AS closed,
       count(*) FILTER (order_status = 'PENDING') AS pending,
       count(*) FILTER (order_status = 'PENDING_PAYMENT') AS pending_payment,
       count(*) FILTER (order_status = 'PROCESSING') AS processing,
       count(*) FILTER (order_status = 'ON_HOLD') AS on_hold,
       count(*) FILTER (order_status = 'PAYMENT_REVIEW') AS payment_review,
       count(*) FILTER (order_status = 'CANCELED') AS canceled,
       count(*) FILTER (order_status = 'SUSPECTED_FRAUD') AS suspected_fraud,
       count(*) - complete - closed - pending - pending_payment - processing - on_hold - payment_review - canceled
           - suspected_fraud AS other_status,
       count(*) AS all_orders
FROM (SELECT DISTINCT payment_type, order_id, order_status FROM ($ordered_lines))
GROUP BY payment_type
