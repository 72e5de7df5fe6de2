"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from windlass.llm import ranked


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]


def plain(docs, items, k):
    counts = [(i, Counter(tokens(t))) for i, t in docs if i is not None]
    whole, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, count in counts:
            m = 50 + 50 * sum(count.values()) * whole // total
            score = sum(
                math.floor(1000 * math.log((2 * whole + 2) / (2 * holders[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 20 * m))
                for w in set(tokens(text)) if w in count
            )
            scores += [(-score, doc)] if score else []
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block,postings,window", [(128, 2_000_000, 1024), (4, 900, 8)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, block, postings, window):
    for name, value in (("BLOCK", block), ("SHARD_POSTINGS", postings), ("FIRST_WINDOW", window)):
        monkeypatch.setattr(ranked, name, value)
    rng = random.Random(3)
    # Word n is n times rarer than word 1, as in real texts.
    words = [f"w{i}" for i in range(300)] + ["é", "É", "Über", "中文"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, odds, k=rng.choice([1, 5, 40, 200]))) for _ in range(500)]
    docs = list(enumerate([None, "", "...", "W1 w1-W2_w3", *texts, *texts[:40], "w7 " * 3000])) + [(None, "w250 w251")]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)] + [("none", None), ("odd", "unseen")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = ranked.ranked(df, spark.createDataFrame(items, "item_id string, text string"), 20)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 20)


def test_empty_tables_and_shared_item_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b"), (3, "c"), (4, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "c"), (7, "b")], "item_id int, text string")
    got = {(r.item_id, r.doc_id) for r in ranked.ranked(docs, items).collect()}
    assert got == {(None, 1), (None, 3), (7, 1), (7, 2)}
    assert ranked.ranked(docs.limit(0), items).count() == 0
    assert ranked.ranked(docs, items.limit(0)).count() == 0
