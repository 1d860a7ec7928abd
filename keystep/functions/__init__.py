"""Column-level functions: timestamp text and JSON records."""

from keystep.functions.records import (
    from_json_records,
    infer_key_set,
    key_set_from_lines,
    quarantine_key_lines,
    to_json_records,
    validate_key_lines,
)
from keystep.functions.timestamps import (
    format_timestamps,
    from_epoch_micros,
    parse_iso_timestamp,
    parse_timestamps,
    timestamp_text,
    to_epoch_micros,
)

__all__ = [
    "format_timestamps",
    "from_epoch_micros",
    "from_json_records",
    "infer_key_set",
    "key_set_from_lines",
    "parse_iso_timestamp",
    "parse_timestamps",
    "quarantine_key_lines",
    "timestamp_text",
    "to_epoch_micros",
    "to_json_records",
    "validate_key_lines",
]
