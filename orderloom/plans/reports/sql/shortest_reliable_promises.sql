SELECT shipping_mode, shipped_lines, promise_days, attained_share
FROM (SELECT *, sum(order_lines) OVER (PARTITION BY shipping_mode)::BIGINT AS shipped_lines
      FROM ($promise_attainment_curve))
WHERE 10 * lines_within >= 9 * shipped_lines
QUALIFY promise_days = min(promise_days) OVER (PARTITION BY shipping_mode)
