"""Schema of the flat export: one row per order line, 53 columns with normalised names."""

ORDER_EXPORT = "order_export"
EXPORT_FILES = "export_files"

# Column names and types, in the source system's usual order.
EXPORT_COLUMNS = {
    "type": "string",
    "days_for_shipping_real": "int",
    "days_for_shipment_scheduled": "int",
    "benefit_per_order": "double",
    "sales_per_customer": "double",
    "delivery_status": "string",
    "late_delivery_risk": "int",
    "category_id": "bigint",
    "category_name": "string",
    "customer_city": "string",
    "customer_country": "string",
    "customer_email": "string",
    "customer_fname": "string",
    "customer_id": "bigint",
    "customer_lname": "string",
    "customer_password": "string",
    "customer_segment": "string",
    "customer_state": "string",
    "customer_street": "string",
    "customer_zipcode": "double",
    "department_id": "bigint",
    "department_name": "string",
    "latitude": "double",
    "longitude": "double",
    "market": "string",
    "order_city": "string",
    "order_country": "string",
    "order_customer_id": "bigint",
    "order_date": "string",
    "order_id": "bigint",
    "order_item_cardprod_id": "bigint",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_id": "bigint",
    "order_item_product_price": "double",
    "order_item_profit_ratio": "double",
    "order_item_quantity": "int",
    "sales": "double",
    "order_item_total": "double",
    "order_profit_per_order": "double",
    "order_region": "string",
    "order_state": "string",
    "order_status": "string",
    "order_zipcode": "double",
    "product_card_id": "bigint",
    "product_category_id": "bigint",
    "product_description": "string",
    "product_image": "string",
    "product_name": "string",
    "product_price": "double",
    "product_status": "int",
    "shipping_date": "string",
    "shipping_mode": "string",
}
EXPORT_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in EXPORT_COLUMNS.items()
)

# export_row (the position in the export) and exported_at are added to each row at ingestion.
ORDER_EXPORT_DDL = f"export_row bigint, exported_at timestamp_ntz, {EXPORT_DDL}"
EXPORT_FILES_DDL = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content binary"
)

ENCODING = "ISO-8859-1"
ID_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    "category_id",
    "department_id",
)
DATE_COLUMNS = ("order_date", "shipping_date")

# PII that must not be written to any table.
PII_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
)

# Columns that are empty, nearly empty or irrelevant to analysis.
UNUSED_COLUMNS = ("product_description", "order_zipcode", "product_image")

# Maps each redundant column to the column it duplicates.
DUPLICATE_COLUMNS = {
    "benefit_per_order": "order_profit_per_order",
    "product_category_id": "category_id",
    "order_customer_id": "customer_id",
}

# Columns treated as duplicates only if the fraction of matching rows exceeds DUPLICATE_MATCH_THRESHOLD.
CANDIDATE_DUPLICATE_COLUMNS = {"sales_per_customer": "sales"}
DUPLICATE_MATCH_THRESHOLD = 0.99

# Maps export column names to their more precise warehouse names.
WAREHOUSE_COLUMN_NAMES = {
    "type": "payment_type",
    "days_for_shipping_real": "days_shipping_real",
    "days_for_shipment_scheduled": "days_shipping_scheduled",
    "order_profit_per_order": "order_item_profit",
    "latitude": "store_latitude",
    "longitude": "store_longitude",
}
