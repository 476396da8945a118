"""Column expressions shared by the operators (all built-in, JVM-side)."""

from servstar.functions.numbers import as_money, round_money, rounded_ratio
from servstar.functions.text import (format_euro, numbered_label, padded_id,
                                     shortest_decimal_text)
from servstar.functions.time import (hour_key, parse_request_time, strip_edges,
                                     time_attributes, weekday_name)

__all__ = [
    "as_money", "round_money", "rounded_ratio", "format_euro", "numbered_label",
    "padded_id", "shortest_decimal_text", "hour_key", "parse_request_time",
    "strip_edges", "time_attributes", "weekday_name",
]
