"""Column names and schemas shared across jobs."""

PARTITION_KEY = ("topic", "kafka_partition")
OFFSET_KEY = (*PARTITION_KEY, "msg_offset")
PRODUCT_HOUR_KEY = ("product", "timestamp_hour")
MASTER_PARTITION_COLUMNS = (*PARTITION_KEY, "timestamp_hour")
TEXT_FIELDS = ("referrer", "action", "prev_page", "page", "visitor", "product")
MASTER_COLUMNS = (
    "timestamp_hour",
    *TEXT_FIELDS,
    *PARTITION_KEY,
    "from_offset",
    "until_offset",
)

MESSAGE_SCHEMA = (
    "topic string, kafka_partition bigint, msg_offset bigint, broker_ts timestamp, "
    "msg_key string, msg_value string"
)
ACTIVITY_SCHEMA = (
    "timestamp_hour bigint, referrer string, action string, prev_page string, page string, "
    "visitor string, product string"
)
ACTION_COUNTS_SCHEMA = (
    "purchase_count bigint, add_to_cart_count bigint, page_view_count bigint"
)


def master_schema(offset_type: str = "bigint") -> str:
    """Return the master dataset's DDL schema. Older writers stored offsets as strings."""
    return (
        f"{ACTIVITY_SCHEMA}, topic string, kafka_partition bigint, "
        f"from_offset {offset_type}, until_offset {offset_type}"
    )
