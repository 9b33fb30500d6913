-- Each data line of each file, typed for the warehouse. `written` holds its doubles before that.
WITH file_lines AS ($file_lines),
headers AS (
    SELECT file_id, [$column_name FOR raw_header IN fields] AS names FROM file_lines WHERE record_no = 0
), records AS (
    SELECT file_id, record_no, quotes_closed AND len(fields) = len(names) AS well_formed,
           [{'key': name, 'value': nullif(fields[list_position(names, name)], '')}
            FOR name IN list_distinct(names) IF quotes_closed AND len(fields) = len(names)] AS cells
    FROM file_lines JOIN headers USING (file_id)
    WHERE record_no > 0
), by_type AS (
    SELECT file_id, record_no, well_formed,
           map_from_entries(cells) AS texts,
           map_from_entries([(cell.key, try_cast(cell.value AS BIGINT))
                             FOR cell IN cells IF regexp_full_match(cell.value, '[+-]?\d+')]) AS whole,
           map_from_entries([(cell.key, try_cast(cell.value AS DOUBLE))
                             FOR cell IN cells IF regexp_full_match(cell.value, '[ \d.eE+-]+')]) AS written
    FROM records
), raw AS (
    SELECT file_id, record_no, well_formed, written,
           whole['order_item_id'] AS order_item_id,
           whole['order_id'] AS order_id,
           whole['customer_id'] AS customer_id,
           whole['product_card_id'] AS product_card_id,
           whole['category_id'] AS category_id,
           whole['department_id'] AS department_id,
           try_cast(whole['days_for_shipping_real'] AS INTEGER) AS days_for_shipping_real,
           try_cast(whole['order_item_quantity'] AS INTEGER) AS order_item_quantity,
           whole['days_for_shipment_scheduled'] AS days_for_shipment_scheduled,
           whole['late_delivery_risk'] AS late_delivery_risk,
           whole['product_status'] AS product_status,
           texts['order_date'] AS order_date,
           texts['shipping_date'] AS shipping_date,
           texts['type'] AS type,
           texts['shipping_mode'] AS shipping_mode,
           texts['delivery_status'] AS delivery_status,
           texts['order_city'] AS order_city,
           texts['product_name'] AS product_name,
           texts['category_name'] AS category_name,
           texts['department_name'] AS department_name,
           written['customer_zipcode'] AS customer_zipcode,
           written['product_price'] AS product_price,
           written['order_item_product_price'] AS order_item_product_price,
           written['order_item_discount'] AS order_item_discount,
           written['sales'] AS sales,
           written['order_item_total'] AS order_item_total,
           written['order_profit_per_order'] AS order_profit_per_order,
           written['order_item_discount_rate'] AS order_item_discount_rate,
           written['order_item_profit_ratio'] AS order_item_profit_ratio,
           written['latitude'] AS latitude,
           written['longitude'] AS longitude
    FROM by_type
)
$typed_lines
