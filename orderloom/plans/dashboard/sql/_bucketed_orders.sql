-- The order dimension with each order's settlement bucket.
SELECT * RENAME (order_date_key AS ordered_on_key),
       (order_status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW')) IS TRUE AS unsettled,
       if(order_status IN ('COMPLETE', 'CLOSED'), 'Settled', if(unsettled, 'Stuck in pipeline', 'Lost'))
           AS status_bucket
FROM dim_order
