-- The fact with the flags and null-free amounts that most statements need.
SELECT *,
       delivery_status IS NOT DISTINCT FROM 'Late delivery' AS late,
       delivery_status IS NOT DISTINCT FROM 'Shipping canceled' AS canceled,
       (order_item_profit < 0) IS TRUE AS losing,
       coalesce(sales, 0) AS sales_or_0,
       coalesce(order_item_profit, 0) AS profit_or_0,
       if(late, sales_or_0, 0) AS late_sales,
       if(order_item_discount_rate = 0, '0%',
          if(order_item_discount_rate <= 0.10, '1-10%',
             if(order_item_discount_rate <= 0.20, '11-20%', '21-25%'))) AS discount_band
FROM fact_order_items
