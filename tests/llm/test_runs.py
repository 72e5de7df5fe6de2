"""Periodic runs against a search that tries every period, on words made up for the test."""

import random

import numpy as np

from windlass.llm import runs


def plain(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_all_runs_are_found():
    rng = random.Random(6)
    texts = [[], [1], [1] * 400, [1, 2] * 40, [1, 1, 2, 1, 1, 2, 1, 1] * 3]
    for _ in range(400):
        letters = rng.choice([1, 2, 2, 3, 5])
        text = [rng.randrange(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            part = text[:rng.randrange(1, 40)] if rng.random() < 0.5 else [rng.randrange(9) for _ in range(rng.randrange(1, 50))]
            text += (part * rng.randrange(2, 6))[:rng.randrange(1, 150)]
        texts.append(text)
    # Fibonacci words are full of runs.
    one, other = [1], [1, 2]
    while len(other) < 900:
        one, other = other, other + one
    texts.append(other)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = np.array([w for t in texts for w in t], np.uint64)
    for least in (12, 5):
        got = runs.periodic_runs(words, row, least)
        at = np.cumsum([0, *map(len, texts)])
        by_text = {i: [] for i in range(len(texts))}
        for start, length, period in got.tolist():
            by_text[row[start]].append((start - at[row[start]], length, period))
        for i, text in enumerate(texts):
            assert by_text[i] == plain(text, least), (least, text)


def test_collapsed_texts(spark):
    phrase = "buy now é "
    texts = [None, "", " \t ", f"hello {phrase * 9}bye", "a b " * 12, "no run here", "x " * 5000]
    docs = spark.createDataFrame([(t, i, "r") for i, t in enumerate(texts)], "text string, doc_id long, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in runs.collapsed(docs).collect()}
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(1, 27, 3)], "hello buy now é bye"),
        4: ([(0, 12, 1)], "a b"), 5: ([], "no run here"), 6: ([(0, 5000, 1)], "x"),
    }
    assert runs.collapsed(docs.limit(0)).count() == 0
