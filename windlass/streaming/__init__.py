"""Structured Streaming jobs.

magnitude     CSV folder -> typed readings -> magnitudes -> CSV sink
fanout        one magnitude stream per participant: start, status, drain, stop
windowed_sum  watermarked tumbling or sliding sums: memory log, changelog, latest totals
replay        feeding recorded batches into a running stream, one micro-batch each
"""
