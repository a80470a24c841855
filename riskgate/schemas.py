"""Schemas of the input tables and field lists of the records derived from them."""

TRANSACTION_FIELDS = {
    "transaction_id": "string",
    "user_id": "string",
    "amount": "double",
    "currency": "string",
    "event_time": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "ip_address": "string",
    "device_fingerprint": "string",
    "merchant_category": "string",
    "transaction_type": "string",
    "country": "string",
}

SENDER_FIELDS = {
    "label_is_fraud": "boolean",
    "label_fraud_type": "string",
    "input_score": "double",
    "latency_ms": "double",
}

# Direct-path live records have all of these fields; stream-path records only STREAM_LIVE_FIELDS.
LIVE_FIELDS = TRANSACTION_FIELDS | {
    "is_fraud": "boolean",
    "fraud_type": "string",
    "fraud_score": "double",
    "latency_ms": "double",
}

STREAM_LIVE_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "country",
    "transaction_type",
    "merchant_category",
    "fraud_score",
    "fraud_type",
    "is_fraud",
    "event_time",
    "latency_ms",
)

ALERT_FIELDS = {
    "alert_id": "string",
    "user_id": "string",
    "amount": "double",
    "currency": "string",
    "fraud_type": "string",
    "fraud_score": "double",
    "country": "string",
    "event_time": "timestamp",
    "latency_ms": "double",
}

PROFILE_VALUES = {
    "avg_amount": "double",
    "std_amount": "double",
    "usual_country": "string",
    "usual_device": "string",
    "usual_categories": "string",
    "total_transactions": "bigint",
    "account_age_days": "int",
    "refund_count_30d": "bigint",
}

PROFILE_FIELDS = {"user_id": "string", **PROFILE_VALUES, "created_at": "timestamp"}

TABLES = {
    "bank_transactions": {
        "seq": "bigint",
        **TRANSACTION_FIELDS,
        **SENDER_FIELDS,
        "received_at": "timestamp",
    },
    "topic_messages": {
        "msg_offset": "bigint",
        "msg_key": "binary",
        "msg_value": "binary",
        "broker_time": "timestamp",
    },
    "alert_feed": {"push_seq": "bigint", "item": "string"},
    "live_feed": {"push_seq": "bigint", "item": "string"},
    "stored_profiles": PROFILE_FIELDS,
    "profile_updates": {"update_seq": "bigint", **PROFILE_FIELDS},
    "forest_trees": {
        "tree_id": "bigint",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "split_feature": "array<int>",
        "threshold": "array<double>",
        "fraud_prob": "array<double>",
    },
    "encoder_classes": {
        "feature": "string",
        "class_value": "string",
        "class_code": "int",
    },
    "fraud_types": {"fraud_type": "string", "type_name": "string"},
    "stored_counters": {"field_name": "string", "field_text": "string"},
    "counter_resets": {"reset_at": "timestamp"},
}

# The countries that the bank serves.
COUNTRIES = ("MA", "FR", "ES", "DE", "IT", "US", "GB", "CN", "BR")

# Placeholder that senders use for an unidentified device.
UNKNOWN_DEVICE = "Unknown_Device"


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def wire_name(column: str) -> str:
    """Return a column's field name in JSON and CSV, where ``event_time`` maps to ``timestamp``."""
    return "timestamp" if column == "event_time" else column
