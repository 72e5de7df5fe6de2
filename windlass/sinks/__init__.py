"""Writers: single-file exports and per-chunk CSV files."""

__all__ = [
]
