"""windlass: event-time windows and sensor-feed jobs on Spark.

The package turns raw accelerometer exports and recorded rate feeds into typed
readings, vector magnitudes, windowed sums and per-participant streams, using
only the DataFrame, SQL and Structured Streaming APIs.

Subpackages
-----------
functions   column expressions: text parsing, magnitudes, time encodings
sources     table loaders, CSV staging and streaming readers, the rate source
sinks       single-file exports and chunk files
operators   reusable DataFrame operators (skew-safe numbering, windows, plans)
streaming   Structured Streaming jobs: windowed sums, magnitude pipelines, fan-out
plans       the named jobs, each a function of (spark, data folder)
"""

__version__ = "0.1.0"
