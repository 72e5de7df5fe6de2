"""Readers: Parquet tables, CSV staging and CSV/rate streams."""
from windlass.sources.rate import rate_stream
from windlass.sources.tables import read_table

__all__ = [
    "rate_stream",
    "read_table",
]
