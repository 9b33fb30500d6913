WITH sightings AS (
    SELECT order_id, exported_at, order_status
    FROM order_export
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY export_row = max(export_row) OVER (PARTITION BY order_id, exported_at)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at)
              - row_number() OVER (PARTITION BY order_id, order_status ORDER BY exported_at) AS run
    FROM sightings
), stays AS (
    SELECT order_id, order_status, min(exported_at) AS started FROM runs GROUP BY order_id, order_status, run
)
SELECT this.order_status,
       count(*) AS stays,
       count(later.started) AS ended_stays,
       count(*) FILTER (later.order_status IN ('COMPLETE', 'CLOSED')) AS settled_next,
       avg(epoch(later.started - this.started)) / 3600 AS avg_hours,
       max(epoch(later.started - this.started)) / 3600 AS max_hours
FROM stays AS this
ASOF LEFT JOIN stays AS later ON this.order_id = later.order_id AND this.started < later.started
GROUP BY ALL
