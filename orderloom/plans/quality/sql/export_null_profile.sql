WITH filled AS (
    SELECT count(CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' THEN nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')
                      ELSE nullif(COLUMNS(*)::VARCHAR, '') END)
    FROM (SELECT * EXCLUDE (export_row, exported_at) FROM order_export)
), counts AS (
    SELECT column_name, (SELECT count(*) FROM order_export) - filled_rows AS missing_rows, filled_rows
    FROM filled UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
)
SELECT *, missing_rows / nullif(missing_rows + filled_rows, 0) AS missing_share, filled_rows = 0 AS all_missing
FROM counts
