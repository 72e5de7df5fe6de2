"""Vectors, web pages and messages against brute force, on small rows made up for the tests."""

import base64
import hashlib
import os

import corpus_pipeline
import numpy as np
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from windlass.llm import components, language, quotes, topk, warc
from windlass.session import new_work_dir


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(150)]
    rows += [(i, [0.5] * 8) for i in range(150, 190)] + [(190, None), (191, [1.0, None]), (192, [float("nan")] * 8), (193, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = df.select("vec_id", topk.quantized(F.col("embedding")).alias("weights"))
    got = topk.top_k(vectors, F.col("vec_id") % 10 == 0, 7).collect()
    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows if i < 190 or i == 193}
    want = set()
    for q in range(0, 190, 10):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:7])}
    assert {tuple(r) for r in got} == want


def test_archives_round_trip(spark):
    html = ["<p>é</p>", "same", None, "same", "", "x" * 700_000, "same"]
    pages = spark.createDataFrame([(i, f"http://h/{i}" if i else None, t) for i, t in enumerate(html)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "archive-test")
    index = warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    for i, text in enumerate(html):
        payload, last = (text or "").encode(), max(k for k, t in enumerate(html) if (t or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), digest)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if last == i else ("revisit", last))
        assert rows[i].payload == (payload if last == i else None)
    # Plain decoders read a whole bundle and skip its seek table.
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{index.first().bundle}") as file:
        with zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as whole:
            assert whole.read().startswith(b"WARC/1.1\r\n")


def test_archive_folders_are_named_for_every_task(spark):
    assert warc.shared_folder(spark, "/data/x y") == "file:///data/x y"
    assert warc.shared_folder(spark, "s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.shared_folder(spark, "hdfs://name:8020/pages") == "hdfs://name:8020/pages"
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_work_dir(spark, "no-pages")
    assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    got = components.components(spark.createDataFrame(links, "u long, v long").repartition(6)).collect()
    assert dict(map(tuple, got)) == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_conversations_follow_quotes(spark):
    # Invented mail: nested quotes, a partial quote, an unknown quote and equal texts.
    mail = [
        ("t", 1, "ann", "Hello all\nWho can help?"),
        ("t", 2, "bob", "> Who  can help?\nI can"),
        ("t", 3, "cyd", ">> Who can help?\n> I can\nThanks"),
        ("t", 4, "dee", "> never written\nLost"),
        ("t", 5, "eve", "> hello all\n> who can help?\nMe too"),
        ("u", 6, None, None),
    ]
    rows = quotes.conversations(spark.createDataFrame(mail, "thread string, message_id long, author string, text string"))
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in rows.collect()}
    assert got == {
        1: (1, 0, None, "Hello all\nWho can help?"), 2: (1, 1, 1, "I can"), 3: (1, 2, 2, "Thanks"),
        4: (4, 0, None, "Lost"), 5: (1, 1, 1, "Me too"), 6: (6, 0, None, ""),
    }


def test_repeated_lines_do_not_change_the_parent(spark):
    # Invented mail: all messages end alike, and some are quoted in part.
    end = "Ann\nACME Ltd\nRegards"
    mail = [
        ("t", 1, f"Hello\n{end}"), ("t", 2, f"ok\n{end}"), ("t", 3, f"Any news?\nNot here\n{end}"),
        ("t", 4, "> ok\n> " + end.replace("\n", "\n> ") + "\nFine"),
        ("t", 5, "> Not here\n> " + end.replace("\n", "\n> ") + "\nSad"),
        ("t", 6, f"ok\n{end}"), ("t", 7, "> ok\n> " + end.replace("\n", "\n> ")),
        ("t", 8, f"Last\n{end}"), ("t", 9, "> Any news?\n> Ann\n> ACME Ltd"),
    ]
    docs = spark.createDataFrame(mail, "thread string, message_id long, text string").withColumn("author", F.lit("ann"))
    got = {r.message_id: r.parent_id for r in quotes.conversations(docs).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 2, 5: 3, 6: None, 7: 6, 8: None, 9: 3}


def test_deep_quotes_and_no_messages(spark):
    # Invented mail: one line is nothing but quote marks.
    mail = [("t", 1, "ann", "hello"), ("t", 2, "bob", ">" * 200_000 + " deep\n> hello\nyes"), ("t", 3, "cyd", "> " * 50_000)]
    docs = spark.createDataFrame(mail, "thread string, message_id long, author string, text string")
    assert {r.message_id: (r.parent_id, r.text) for r in quotes.conversations(docs).collect()} == {1: (None, "hello"), 2: (1, "yes"), 3: (None, "")}
    assert quotes.conversations(docs.limit(0)).count() == 0


def test_long_reply_chains_reach_their_first_message(spark):
    # Invented mail: each message quotes the one before it, and a second reply joins halfway.
    mail = [("t", i, "ann", f"> line {i - 1}\nline {i}") for i in range(1, 22)] + [("t", 30, "bob", "> line 10\nelse")]
    rows = quotes.conversations(spark.createDataFrame(mail, "thread string, message_id long, author string, text string"))
    got = {r.message_id: (r.conversation_id, r.depth) for r in rows.collect()}
    assert got == {i: (1, i - 1) for i in range(1, 22)} | {30: (1, 10)}


def test_languages(spark, small_root):
    root = os.path.join(os.path.dirname(small_root), "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = language.letter_model(docs.where("doc_id % 2 = 0"))
    logs = docs.where("doc_id % 2 = 1").select("lang", language.text_evidence("text", model).alias("logs"))
    best = F.element_at(F.lit(model.languages), F.array_position("logs", F.array_max("logs")).cast("int"))
    assert logs.agg(F.avg((best == F.col("lang")).cast("int"))).first()[0] > 0.97
    page = spark.createDataFrame(
        [(1, "http://a.example.fr/", '<html lang="fr"><p>123'), (2, None, None), (3, "nonsense", "<html lang=xx>")],
        "page_id long, url string, html string",
    )
    assert language.fused(language.page_evidence(page, model), model).count() == 3


def test_fused_evidence_matches_plain_python(spark):
    rng = np.random.default_rng(8)
    names = [*(f"{a}{b}" for a in "abcdef" for b in "uvwxyz"), language.UNKNOWN]
    model = language.LetterModel(names, np.zeros((len(names), language.BUCKETS), np.float32))
    rows = []
    for i in range(150):
        logs = np.zeros(len(names)) if i % 9 == 0 else rng.normal(size=len(names)) * 4
        declared, suffix = (None, names[i % 5], "zz")[i % 3], (None, "fr", "de")[i % 3]
        rows.append((i, declared, suffix, f"{suffix}{i % 4}", logs.tolist()))
    given = spark.createDataFrame(rows, "key long, declared string, suffix string, host string, logs array<double>")
    got = language.fused(given, model)
    shares = {r[0]: np.exp(r[4]) / np.exp(r[4]).sum() for r in rows}

    def summed(at, value):
        return sum((shares[r[0]] for r in rows if r[at] == value), np.zeros(len(names)))

    whole = sum(shares.values())
    everywhere = np.maximum(whole / whole.sum(), language.FLOOR)
    for row in got.collect():
        _, declared, suffix, host, logs = rows[row.key]
        told = sum(shares[r[0]] for r in rows if (r[1] in names and r[1]) == (declared in names and declared))
        told = np.log((told + 0.5) / (whole + 0.5 * len(names) + 0.5))
        parent = summed(2, suffix) + language.SMOOTHING * everywhere
        parent /= summed(2, suffix).sum() + language.SMOOTHING
        prior = summed(3, host) - shares[row.key] + language.SMOOTHING * parent
        logs = np.array(logs) + told + np.log(prior / (summed(3, host).sum() - 1 + language.SMOOTHING))
        chance = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
        assert row.language == names[int(chance.argmax())] and abs(row.confidence - chance.max()) < 1e-6
    assert language.fused(given.limit(0), model).count() == 0


def test_rare_languages_are_known_at_every_size(spark):
    rows = [(i, f"common words {i}", "en") for i in range(600)] + [(600, "sjaldgæf orð", "is"), (None, "harvinaisia sanoja", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.letter_model(docs, 20).languages == ["en", "fi", "is", language.UNKNOWN]


def test_declared_language_counts_after_a_long_comment(spark):
    html = f"<!-- {'licence ' * 2000} -->\n<html lang='fr'><p>123"
    page = spark.createDataFrame([(1, None, html)], "page_id long, url string, html string")
    model = language.LetterModel(["fr", language.UNKNOWN], np.zeros((2, language.BUCKETS), np.float32))
    assert language.page_evidence(page, model).first().declared == "fr"


def test_pipeline_keeps_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
        docs = kept
    assert {"doc_id", "sequence_id", "ids"} <= {*corpus_pipeline.run(spark, small_root).columns}


def test_pipeline_stages_keep_odd_rows_and_clashing_columns(spark, small_root):
    # The credential is made up for the test.
    secret = "password = " + "q7Zk9WmX2vLt" + "B4nR"
    clean = spark.read.parquet(f"{small_root}/documents.parquet").where("lang = 'en' and n_chars > 500").first().text
    rows = [(1, clean), (1, clean), (2, f"{clean} {secret}"), (3, None), (4, ""), (None, clean), (None, None)]
    clashing = ["severity", "logs", "live_doc", "live_values", "label", "kept", "component_id", "hood", "a.b"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.lit("s").alias("source"), *(F.lit(c).alias(c) for c in clashing)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            got = stage(spark, given, small_root)
            assert got.columns == docs.columns, name
            kept = got.collect()
            assert all(list(r)[4:] == clashing for r in kept), name
            if given is not docs:
                assert not kept, name
            elif name == "near_duplicates":
                assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 1, 3, 4]
            else:
                assert len(kept) == len(rows), name
            if given is docs and name == "credentials":
                assert [secret in (r.text or "") for r in kept] == [False] * len(rows)
