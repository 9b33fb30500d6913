WITH raw AS (FROM order_export)
$typed_lines
