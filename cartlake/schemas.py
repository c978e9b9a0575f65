"""Table schemas, column names and keys for the marketplace export."""

# Position of a record in its source file, used as the tiebreaker between conflicting rows.
LINE_NO = "line_no"

# Lineage columns added in the Bronze layer.
SOURCE_FILE = "_source_file"
INGESTION_TS = "_ingestion_ts"
API_URL = "_api_url"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"

ORDER_TIMES = (PURCHASED_AT, APPROVED_AT, HANDED_OVER_AT, DELIVERED_AT, ESTIMATED_AT)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")

# Raw export schemas. Timestamps remain strings until Silver, and the "lenght" typo comes from the source.
EXPORT_SCHEMAS = {
    "orders": dict.fromkeys(ORDER_COLUMNS, "string"),
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "bigint",
        "product_length_cm": "bigint",
        "product_height_cm": "bigint",
        "product_width_cm": "bigint",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Columns parsed as timestamps in the Silver layer.
TIME_COLUMNS = {
    "orders": ORDER_TIMES,
    "order_updates": ORDER_TIMES,
    "reviews": REVIEW_TIMES,
    "dim_feriados": ("date",),
}

# Silver co-locates rows with the same key in one file, so partial aggregation combines them before a shuffle.
STORAGE_KEYS = {"order_items": "order_id"}

# Expected primary key of each table.
TABLE_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "reviews": ("review_id",),
    "category_translation": ("product_category_name",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
}
