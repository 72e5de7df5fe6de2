"""Silence alarms on made-up lines: batch sizes and retries change nothing."""

from windlass.streaming.silence import add_silences, read_alarms

BASE = 1714802700000


def test_batch_sizes_and_retries_change_nothing(spark, scratch_dir):
    # Seconds after the start; B falls silent, sends a late line that is too old to end it, and returns.
    sent = [("A", 0), ("B", 1), ("A", 9), ("A", 12), ("b ", 1.5), ("A", 14), ("B", 15), (None, 90), ("C", 2), ("A", 40), ("C", 41)]
    rows = [(i, str(int(BASE + 1000 * s)), p) for i, (p, s) in enumerate(sent)]
    lines = spark.createDataFrame(rows, "line_no bigint, time string, pid string")
    want = {("B", 1, 3, 6), ("B", 15, 9, None), ("C", 2, 8, 10)}
    for size in (1, 4, 20):
        path = f"{scratch_dir}/{size}"
        for batch, first in enumerate(range(0, len(rows), size)):
            part = lines.where(f"line_no >= {first} and line_no < {first + size}")
            for _ in range(1 + (batch == 1)):
                add_silences(part, batch, path)
        got = {(r.pid, int(r.last_time.timestamp() - BASE / 1000), r.alarm_line, r.back_line) for r in read_alarms(spark, path).collect()}
        assert got == want, size


def test_silences_across_distant_lines(spark, scratch_dir):
    # Made-up lines whose numbers lie far apart, so that they are put in order in separate groups.
    sent = [("A", 0), ("B", 1), ("A", 9), ("A", 12), ("B", 1.5), ("A", 14), ("B", 15), ("C", 2), ("A", 40), ("C", 41)]
    rows = [(i * 40_000, str(int(BASE + 1000 * s)), p) for i, (p, s) in enumerate(sent)]
    add_silences(spark.createDataFrame(rows, "line_no bigint, time string, pid string"), 0, scratch_dir)
    got = {(r.pid, int(r.last_time.timestamp() - BASE / 1000), r.alarm_line // 40_000, r.back_line and r.back_line // 40_000)
           for r in read_alarms(spark, scratch_dir).collect()}
    assert got == {("B", 1, 3, 6), ("B", 15, 8, None), ("C", 2, 7, 9)}
