WITH lines AS ($ordered_lines),
levels AS (
    SELECT CASE grouping(status_bucket, order_status) WHEN 0 THEN 'status' WHEN 1 THEN 'bucket' ELSE 'total' END
               AS row_level,
           status_bucket,
           order_status,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(sales), 0)::DOUBLE AS order_value
    FROM lines
    GROUP BY ROLLUP (status_bucket, order_status)
)
SELECT *,
       order_value / (SELECT nullif(sum(sales), 0) FROM lines) AS share_of_total,
       if(row_level = 'status', order_value, NULL)
           / (SELECT nullif(sum(sales), 0) FROM lines WHERE status_bucket = levels.status_bucket) AS share_of_bucket
FROM levels
