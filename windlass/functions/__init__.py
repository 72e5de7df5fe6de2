"""Column expressions shared by every job."""

from windlass.functions.parsing import (
    axis_value,
    clean_text,
    event_time,
    is_blank,
    time_encoding,
    vector_magnitude,
)

__all__ = [
    "axis_value",
    "clean_text",
    "event_time",
    "is_blank",
    "time_encoding",
    "vector_magnitude",
]
