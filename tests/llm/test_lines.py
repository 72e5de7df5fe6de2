"""Repeated lines against a plain count, on small texts made up for the test."""

import random

import pytest

from windlass.llm import lines

BLANK = " \t\n\v\f\r"


def plain(texts, least, least_chars, keep_first):
    keys = [[x.strip(BLANK).translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")] for t in texts]
    holders = {}
    for i, own in enumerate(keys):
        for key in own:
            holders.setdefault(key, set()).add(i)
    out = {}
    for i, own in enumerate(keys):
        kept = []
        for n, key in enumerate(own):
            repeated = len(key) >= max(least_chars, 1) and len(holders[key]) >= least
            first = keep_first and i == min(holders[key]) and own.index(key) == n
            if not repeated or first:
                kept.append((texts[i] or "").split("\n")[n])
        out[i] = len(own), len(own) - len(kept), "\n".join(kept)
    return out


def made_up():
    rng = random.Random(8)
    pool = ["Menu", " menu\t", "MENU", "É", "é", "", "  ", "a\rb", "x" * 600, "Read more", "中文行", "ab"]
    pool += [f"line {i}" for i in range(40)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    return [None, "", "\n", "\n\n", "only here", *texts]


@pytest.mark.parametrize("least,least_chars,keep_first", [(10, 1, False), (2, 3, False), (3, 1, True)])
def test_lines_match_a_plain_count(spark, least, least_chars, keep_first):
    texts = made_up()
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, lines string")
    got = lines.without_repeated_lines(docs.repartition(5), least, least_chars, keep_first).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain(texts, least, least_chars, keep_first)


def test_full_filters_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST_BITS", 1 << 4)
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = lines.without_repeated_lines(docs, 3).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain(texts, 3, 1, False)


def test_repeated_rows_count_once_and_come_back(spark):
    rows = [(1, "same\na"), (1, "same\na"), (None, "same\nb"), (None, "same\nc"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in lines.without_repeated_lines(docs, 4).collect())
    assert got == [(0, 0, "same\nb"), (0, 0, "same\nc"), (1, 0, "same\na"), (1, 0, "same\na"), (2, 0, "")]
    assert {r.n_dropped for r in lines.without_repeated_lines(docs, 3).collect()} == {0, 1}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0
