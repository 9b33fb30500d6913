-- The rows of `raw` under the warehouse's names and types.
SELECT *,
       strftime(order_date, '%Y%m%d')::BIGINT AS order_date_key,
       strftime(shipping_date, '%Y%m%d')::BIGINT AS shipping_date_key
FROM (
    SELECT * EXCLUDE (order_date, shipping_date, customer_zipcode, product_price, product_status,
                      late_delivery_risk, order_item_product_price, order_item_discount, sales,
                      order_item_total, order_item_discount_rate, order_item_profit_ratio),
           CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                 AND order_date NOT LIKE '%/0000 %'
                THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS order_date,
           CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                 AND shipping_date NOT LIKE '%/0000 %'
                THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipping_date,
           coalesce(try_cast(trunc(customer_zipcode) AS INTEGER), -1) AS customer_zipcode,
           try_cast(product_price::VARCHAR AS DECIMAL(12, 2)) AS product_price,
           try_cast(product_status AS SMALLINT) AS product_status,
           type AS payment_type,
           try_cast(order_item_product_price::VARCHAR AS DECIMAL(12, 2)) AS order_item_product_price,
           try_cast(order_item_discount::VARCHAR AS DECIMAL(12, 2)) AS order_item_discount,
           try_cast(sales::VARCHAR AS DECIMAL(12, 2)) AS sales,
           try_cast(order_item_total::VARCHAR AS DECIMAL(12, 2)) AS order_item_total,
           try_cast(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS order_item_profit,
           try_cast(days_for_shipping_real AS SMALLINT) AS days_shipping_real,
           try_cast(days_for_shipment_scheduled AS SMALLINT) AS days_shipping_scheduled,
           try_cast(late_delivery_risk AS SMALLINT) AS late_delivery_risk,
           try_cast(order_item_discount_rate::VARCHAR AS DECIMAL(6, 4)) AS order_item_discount_rate,
           try_cast(order_item_profit_ratio::VARCHAR AS DECIMAL(6, 4)) AS order_item_profit_ratio,
           try_cast(latitude::VARCHAR AS DECIMAL(9, 6)) AS store_latitude,
           try_cast(longitude::VARCHAR AS DECIMAL(9, 6)) AS store_longitude
    FROM raw
)
