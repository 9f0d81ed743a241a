"""Reading landed tables and decoding their payloads."""

from postlytics.sources.tables import read_table, post_log
from postlytics.sources.payload import (
    POST_PAYLOAD_SCHEMA,
    parse_records,
    decoded_posts,
    rejected_records,
)

__all__ = [
    "read_table", "post_log", "POST_PAYLOAD_SCHEMA", "parse_records",
    "decoded_posts", "rejected_records",
]
