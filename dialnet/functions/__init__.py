"""Column expressions shared by the operators (all JVM-side built-ins)."""

from dialnet.functions.phones import (
    digit_id, normal_phone, numeric_id, numeric_id_reason, ordered_pair, trim_phone)
from dialnet.functions.times import parse_call_time, parse_call_time_folded, parse_cutoff
from dialnet.functions.text import score_line, triangle_line, overlap_ratio

__all__ = [
    "digit_id", "normal_phone", "numeric_id", "numeric_id_reason", "ordered_pair",
    "trim_phone", "parse_call_time", "parse_call_time_folded", "parse_cutoff",
    "score_line", "triangle_line", "overlap_ratio",
]
