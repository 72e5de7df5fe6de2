"""Reusable DataFrame operators.

aggregates   grouped sums, distinct keys, column profiles, ranks
feeds        feed plans: members, line counts, usable chunks, staged chunks
joins        materialising small tables and broadcasting them only when small
microbatch   the micro-batch model of watermarked windowed aggregations
projections  column selection, exact key splits, lenient or strict casts
readings     typed accelerometer fields and per-line quality checks
sequence     ordered numbering and running maxima, split for hot keys
"""
