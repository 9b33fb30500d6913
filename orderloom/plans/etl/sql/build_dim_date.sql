SELECT strftime(seen, '%Y%m%d')::BIGINT AS date_key,
       seen AS full_date,
       year(seen)::SMALLINT AS year,
       quarter(seen)::SMALLINT AS quarter,
       month(seen)::SMALLINT AS month,
       monthname(seen) AS month_name,
       day(seen)::SMALLINT AS day,
       dayname(seen) AS day_of_week,
       isodow(seen) > 5 AS is_weekend
FROM (SELECT DISTINCT unnest([order_date::DATE, shipping_date::DATE]) AS seen FROM ($export_lines))
WHERE seen IS NOT NULL
