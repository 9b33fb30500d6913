WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start,
           count(DISTINCT order_id) AS orders,
           max(exported_at::DATE - order_date::DATE)::INTEGER AS max_delay_days
    FROM ($export_lines)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(prior.orders, 0) AS prev_week_orders, this.orders < prev_week_orders / 2 AS collapsed
FROM weeks AS this
LEFT JOIN weeks AS prior ON prior.week_start = this.week_start - 7
