"""Small made-up feeds with known windowed results."""

import datetime as dt

BASE = dt.datetime(2024, 1, 1)
SCHEMA = "value bigint, timestamp timestamp, delivered_at timestamp"

# Four delivery batches of (second after BASE, value); batch b is delivered in
# the b-th 20-second trigger interval after BASE + 10 minutes.
LATE_BATCHES = [
    [(1, 1), (29, 2), (30, 4)],
    [(10, 8), (70, 16)],
    [(11, 32), (71, 64)],
    [(12, 128), (61, 256), (100, 512)],
]


def late_rows(batches=LATE_BATCHES):
    rows = []
    for b, batch in enumerate(batches):
        delivered = BASE + dt.timedelta(minutes=10, seconds=20 * b + 1)
        for sec, value in batch:
            rows.append((value, BASE + dt.timedelta(seconds=sec), delivered))
    return rows


def at(sec):
    return BASE + dt.timedelta(seconds=sec)
