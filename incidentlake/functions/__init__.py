"""Column expressions shared by the operators."""

from incidentlake.functions.text import (
    epoch_day,
    is_blank,
    normalize_label,
    parse_millis,
    split_fields,
    trim_text,
    upper_text,
)
from incidentlake.functions.time import daily_index_name, ms_utc_date, ts_utc_date
from incidentlake.functions.json import (
    alerts_array,
    doc_as_map,
    doc_keys,
    drop_top_level_key,
    json_text_fields,
    location_xy,
)

__all__ = [
    "alerts_array", "daily_index_name", "doc_as_map", "doc_keys", "drop_top_level_key",
    "epoch_day", "is_blank", "json_text_fields", "location_xy", "ms_utc_date",
    "normalize_label", "parse_millis", "split_fields", "trim_text", "ts_utc_date", "upper_text",
]
