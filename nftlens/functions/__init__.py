"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from nftlens.functions.parsing import (
    ascii_lower,
    epoch_seconds,
    is_digits,
    parse_sale_time,
    rate_answer_text,
    read_number,
    scale_units,
    trim_ws,
    whole_json,
)
from nftlens.functions.formatting import (
    exact_units,
    format_amount,
    format_units_float32,
    format_units_float32_text,
    scale_units_float32,
    snapshot_label,
    token_map_get,
)

__all__ = [
    "ascii_lower",
    "epoch_seconds",
    "is_digits",
    "parse_sale_time",
    "rate_answer_text",
    "read_number",
    "scale_units",
    "trim_ws",
    "whole_json",
    "exact_units",
    "format_amount",
    "format_units_float32",
    "format_units_float32_text",
    "scale_units_float32",
    "snapshot_label",
    "token_map_get",
]
