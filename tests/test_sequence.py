"""Skew-safe numbering and running maxima, checked against a brute force."""

import random

from windlass.operators.sequence import max_of_earlier, number_within_key


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [rnd.choice(["a", "b", "c", None]) for _ in range(n - n // 3)]
    rnd.shuffle(keys)
    orders = rnd.sample(range(5 * n), n)
    return [(k, o, None if rnd.random() < 0.1 else rnd.randint(0, 1000)) for k, o in zip(keys, orders)]


def test_number_within_key_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {
        r.o: (r.seq, r.total)
        for r in number_within_key(df, "k", "o", out="seq", total_out="total", span=16).collect()
    }
    for key in {r[0] for r in rows}:
        mine = sorted(o for k, o, _ in rows if k == key)
        for i, o in enumerate(mine, 1):
            assert got[o] == (i, len(mine))


def test_global_numbering(spark):
    rows = _rows(200, seed=3)
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {r.o: r.seq for r in number_within_key(df, None, "o", span=8).collect()}
    assert got == {o: i for i, o in enumerate(sorted(o for _, o, _ in rows), 1)}


def test_max_of_earlier_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {r.o: r.m for r in max_of_earlier(df, "k", "o", "v", out="m", span=16).collect()}
    for k, o, _ in rows:
        earlier = [v for k2, o2, v in rows if k2 == k and o2 < o and v is not None]
        assert got[o] == (max(earlier) if earlier else None)
