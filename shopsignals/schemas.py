"""Explicit schemas for the input tables. The library never uses schema inference."""

EVENT_SCHEMA = (
    "session_id string, user_id string, product_id string, event_type string, "
    "event_time timestamp_ntz, category string"
)
EVENT_COLUMNS = (
    "session_id",
    "user_id",
    "product_id",
    "event_type",
    "event_time",
    "category",
)

TOP_PRODUCTS_TYPE = "array<struct<product_id:string,score:bigint>>"
PROFILE_SCHEMA = f"user_id string, top_products {TOP_PRODUCTS_TYPE}"
STORED_PAIR_SCHEMA = "item_a string, item_b string, pair_count bigint"

INPUT_SCHEMAS = {
    "shop_log": f"{EVENT_SCHEMA}, load_date date",
    "log_lines": "file_name string, line_no bigint, line_text string",
    "stored_profiles": PROFILE_SCHEMA,
    "stored_pairs": STORED_PAIR_SCHEMA,
    "profile_files": "file_name string, export_date date, file_text string",
    "pair_rows": "product_1 string, product_2 string, pair_count string, export_date date",
    "lookup_requests": (
        "request_id bigint, request_kind string, user_id string, item_id string, "
        "requested_at timestamp_ntz"
    ),
    "campaign_sends": (
        "send_id bigint, user_id string, product_id string, campaign_flag string, "
        "sent_at timestamp_ntz"
    ),
    "discount_trial": (
        "message_id bigint, user_id string, product_id string, campaign_flag string, "
        "sent_at timestamp_ntz, ordered_at timestamp_ntz"
    ),
}
