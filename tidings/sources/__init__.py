"""Table readers, message decoding and encoding, and topic streams."""

from tidings.sources.messages import (
    classify_messages,
    decode_messages,
    encode_records,
    parse_messages,
    route_topic,
    valid_records,
)
from tidings.sources.tables import read_table, table_path

__all__ = [
    "classify_messages",
    "decode_messages",
    "encode_records",
    "parse_messages",
    "route_topic",
    "valid_records",
    "read_table",
    "table_path",
]
