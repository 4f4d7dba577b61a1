"""Column expressions shared by the operators: tokens, times and text."""

from keyedflow.functions.text import cogroup_line, join_pair_line
from keyedflow.functions.times import (
    LOG_TIME_FORMAT,
    epoch_millis,
    epoch_seconds_to_ts,
    format_log_time,
    parse_log_time,
    window_start,
)
from keyedflow.functions.tokens import decode_utf8, split_fields, tokens

__all__ = [
    "LOG_TIME_FORMAT", "cogroup_line", "decode_utf8", "epoch_millis", "epoch_seconds_to_ts",
    "format_log_time", "join_pair_line", "parse_log_time", "split_fields", "tokens",
    "window_start",
]
