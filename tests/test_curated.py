"""The clean table of readings: repeats in later batches, retries and reasons, on made-up lines."""

from windlass.streaming.curated import add_to_curated, read_curated

LINES = [
    (1, "1714802703946", "AB1234", "1", "2", "3"), (2, " 2024-05-04 06:05:03.946 ", "ab1234 ", "1.0", "2e0", "+3"),
    (3, "1714802703946", "AB1234", "1", "2", "4"), (4, "0", "AB1234", "1", "2", "3"), (5, "ERR", "AB1234", "1", "2", "3"),
    (6, "1714802703946", "ZZ0000", "1", "2", "3"), (7, "1714802703946", None, "1", "2", "3"), (8, "1714802703946", "AB1234", "inf", "2", "3"),
]


def test_lines_fed_again_add_no_reading(spark, scratch_dir):
    people = spark.createDataFrame([("AB1234", None, 20)], "pid string, device string, sample_hz int")
    lines = spark.createDataFrame(LINES, "line_no bigint, time string, pid string, x string, y string, z string")
    path = f"{scratch_dir}/readings"
    add_to_curated(lines, 0, people, path)
    again = lines.withColumn("line_no", lines["line_no"] + 100)
    for batch, rows in ((1, again), (2, again.limit(0)), (3, lines), (0, lines), (1, again)):
        add_to_curated(rows, batch, people, path)
        assert sorted((r.line_no, r.z) for r in read_curated(spark, path).collect()) == [(1, 3.0), (3, 4.0)]
    aside = spark.read.parquet(f"{path}/set_aside").where("batch = 0").collect()
    assert {r.line_no: r.reason for r in aside} == {
        4: "clock_unset", 5: "time_invalid", 6: "pid_unknown", 7: "pid_missing", 8: "axis_invalid"
    }
    assert {(r.line_no, r.time, r.pid, r.x, r.y, r.z) for r in aside} == set(LINES[3:])


def test_batches_are_not_cached(spark, scratch_dir, monkeypatch):
    people = spark.createDataFrame([("AB1234", None, 20)], "pid string, device string, sample_hz int")
    lines = spark.createDataFrame(LINES, "line_no bigint, time string, pid string, x string, y string, z string")
    cached = []
    monkeypatch.setattr(type(lines), "persist", lambda df, *level: cached.append(df) or df)
    add_to_curated(lines, 0, people, f"{scratch_dir}/readings")
    assert not cached and read_curated(spark, f"{scratch_dir}/readings").count() == 2
