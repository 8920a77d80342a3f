"""Column expressions: durations, segment lists, calendar parts and guarded statistics."""

from farelens.functions.calendar import (
    add_calendar_parts,
    format_epoch_utc,
    parse_date,
    strip_time_suffix,
    weekday_name,
)
from farelens.functions.durations import add_duration_seconds, iso_duration_seconds
from farelens.functions.segments import (
    first_segment,
    segment_sum,
    split_segment_ints,
    split_segment_longs,
    split_segments,
)
from farelens.functions.stats import flag_share, guarded_corr, sample_stddev

__all__ = [
    "add_calendar_parts", "format_epoch_utc", "parse_date", "strip_time_suffix", "weekday_name",
    "add_duration_seconds", "iso_duration_seconds",
    "first_segment", "segment_sum", "split_segment_ints", "split_segment_longs", "split_segments",
    "flag_share", "guarded_corr", "sample_stddev",
]
