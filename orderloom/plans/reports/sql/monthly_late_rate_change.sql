WITH months AS (
    SELECT year, month, count(*)::HUGEINT AS n, count(*) FILTER (late)::HUGEINT AS k
    FROM ($ordered_lines)
    WHERE date_key IS NOT NULL
    GROUP BY ALL
)
SELECT this.year::INTEGER AS year,
       this.month::INTEGER AS month,
       round(10000 * this.k // this.n, -1) / 100 AS late_pct,
       round(10000 * prior.k // prior.n, -1) / 100 AS prev_month_late_pct,
       round(10000 * (this.k * prior.n - prior.k * this.n) // (this.n * prior.n), -1) / 100 AS change_pts
FROM months AS this
ASOF LEFT JOIN months AS prior ON this.year::INTEGER * 12 + this.month > prior.year::INTEGER * 12 + prior.month
ORDER BY 1, 2
