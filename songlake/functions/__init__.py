"""Scalar column functions: match keys, decimal text, calendar parts, activity fields."""

from songlake.functions.activity import is_known_user, is_play, level_rank, platform, state_codes
from songlake.functions.calendar import calendar_parts, epoch_ms_to_timestamp, hour_start
from songlake.functions.text import double_text, is_blank, match_key

__all__ = [
    "calendar_parts",
    "double_text",
    "epoch_ms_to_timestamp",
    "hour_start",
    "is_blank",
    "is_known_user",
    "is_play",
    "level_rank",
    "match_key",
    "platform",
    "state_codes",
]
