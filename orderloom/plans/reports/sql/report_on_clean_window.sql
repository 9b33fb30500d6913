WITH inside AS (
    FROM fact_order_items
    WHERE order_date_key IN (SELECT date_key FROM dim_date WHERE full_date BETWEEN '2015-01-01' AND '2017-09-30')
)
FROM (
    WITH fact_order_items AS (FROM inside)
    SELECT 'review' AS layer, * FROM ($run_business_review)
    UNION ALL SELECT 'dashboard', * FROM ($refresh_dashboard)
    UNION ALL SELECT 'views', * FROM ($view_figures)
)
