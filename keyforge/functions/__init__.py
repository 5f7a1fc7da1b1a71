"""Column expressions: field splitting, time-based ids, set/map views, text forms."""

from keyforge.functions.columns import (
    as_set,
    double_text,
    fail_when,
    is_decimal_text,
    is_integer_text,
    map_as_text,
    split_fields,
    uuid_v1_from,
    uuid_v1_ticks,
    uuid_v1_time,
)

__all__ = [
    "as_set",
    "double_text",
    "fail_when",
    "is_decimal_text",
    "is_integer_text",
    "map_as_text",
    "split_fields",
    "uuid_v1_from",
    "uuid_v1_ticks",
    "uuid_v1_time",
]
