"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Gives the same ids as the ``tokenizers`` library for a byte-level BPE file. All
texts of a slice are cut into words at once; only the distinct words are
encoded. Their symbols lie in one flat array, and each round merges the
lowest-rank pair of every word, found by binary search over sorted pair keys.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from windlass.llm.texts import flat, ranges, slices, span_hashes
from windlass.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Bytes that are encoded at a time; encoding takes about 70 bytes of memory for each.
ENCODE_BYTES = 256 << 10
#: A white-space character between two visible ASCII ones always begins a word.
_BREAK = re.compile(rb"(?<=[!-~])[ \n](?=[!-~])")
#: Encoded words are kept from slice to slice until they hold this many ids.
KNOWN_IDS = 1_000_000

_NO_PAIR = np.int64(1 << 40)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: What the split pattern takes for white space.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(c, _OTHER) for c in first], np.uint8)
    kinds[_SPACES] = _SPACE
    return kinds


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary as arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        vocab, letters = rules["model"]["vocab"], byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in rules["added_tokens"]}
        self.of_byte = np.array([vocab[x] for x in letters], np.int64)
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        as_byte = {x: b for b, x in enumerate(letters)}
        spelled = {i: bytes(as_byte[x] for x in token) for token, i in vocab.items()}
        spelled |= {i: text for text, i in self.special.items()}
        parts = [spelled.get(i, b"") for i in range(self.base)]
        self.spelled = np.frombuffer(b"".join(parts), np.uint8)
        self.spelled_size = np.array([len(p) for p in parts], np.int64)
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_at = np.zeros(0, np.int64)
        self.known_size = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], _NO_PAIR)

    def _merge(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that lie end to end; returns their ids and id counts."""
        symbol, word = self.of_byte[data], np.repeat(np.arange(len(size)), size)
        rank = np.full(len(symbol), _NO_PAIR)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.minimum.reduceat(rank, first)
            going = np.repeat(least < _NO_PAIR, np.diff(np.append(first, len(word))))
            if not going.all():
                done.append((word[~going], symbol[~going]))
                symbol, word, rank = symbol[going], word[going], rank[going]
                if not len(symbol):
                    break
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                least = least[least < _NO_PAIR]
            at = np.flatnonzero(rank == np.repeat(least, np.diff(np.append(first, len(word)))))
            # In a run of one repeated symbol, pairs overlap: every other one merges.
            run = np.cumsum(np.concatenate([[True], np.diff(at) != 1]))
            place = np.arange(len(at)) - np.searchsorted(run, run)
            at = at[place % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            near = np.zeros(len(symbol), bool)
            near[at] = near[at[at > 0] - 1] = True
            changed = np.flatnonzero(near)
            rank[changed] = _NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        if not done:
            return symbol, np.zeros(len(size), np.int64)
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(size))

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start, as the vocabulary's split pattern cuts them.

        The pattern takes a contraction ('s 't 're 've 'm 'll 'd), a run of
        letters, numbers or other marks with one blank before it, or white space
        up to the last one before a word. Special tokens are words of their own.
        """
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width)])
        edge = np.zeros(len(points) + 1, bool)
        edge[np.searchsorted(at, offsets)] = True
        specials = []
        for text in self.special:
            spot = raw.find(text)
            while spot >= 0:
                if np.searchsorted(offsets, spot, "right") == np.searchsorted(offsets, spot + len(text) - 1, "right"):
                    specials.append(np.searchsorted(at, [spot, spot + len(text)]))
                    spot += len(text) - 1
                spot = raw.find(text, spot + 1)
        for a, b in specials:
            edge[[a, b]] = True
        kind = _kinds()[points]
        before = np.concatenate([[255], kind[:-1]])
        before[edge[:-1]] = 255
        after = np.concatenate([kind[1:], [255]])
        after[edge[1:]] = 255
        blank = np.concatenate([[False], points[:-1] == 32]) & ~edge[:-1]
        start = np.where(
            kind == _SPACE, (before != _SPACE) | ((after != _SPACE) & (after != 255)), (kind != before) & ~blank
        )
        quote = np.flatnonzero((points == 39) & start & (after == _LETTER))
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        one = quote[np.isin(padded[quote + 1], [ord(x) for x in "stmd"])]
        pair = padded[quote + 1].astype(np.int64) << 32 | padded[quote + 2]
        two = quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & ~edge[quote + 2]]
        for found, size in ((one, 2), (two, 3)):
            start[found + 1] = False
            after_it = found + size
            start[after_it[after_it < len(points)]] = True
        start |= edge[:-1]
        for a, b in specials:
            start[a + 1:b] = False
        return at[:-1][start]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and each text's offsets in them.

        Long texts are cut between words, so memory does not grow with them,
        unless they have no white space.
        """
        cuts, last = [], 0
        for at in range(ENCODE_BYTES, len(data), ENCODE_BYTES):
            found = _BREAK.search(data, max(at, last))
            if found is None:
                break
            if found.start() > last:
                cuts.append(last := found.start())
        edges = np.unique(np.concatenate([offsets, cuts]).astype(np.int64))
        if not cuts:
            return self._encode(data, offsets)
        pieces, sizes = [], np.zeros(len(edges), np.int64)
        for a, b in slices(edges, ENCODE_BYTES):
            ids, at = self._encode(data[edges[a]:edges[b]], edges[a:b + 1] - edges[a])
            pieces.append(ids)
            sizes[a + 1:b + 1] = np.diff(at)
        return np.concatenate(pieces), np.cumsum(sizes)[np.searchsorted(edges, offsets)]

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, sample, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known_ids) > KNOWN_IDS:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        fresh = np.append(self.known, np.uint64(0))[place] != hashes
        fresh |= place == len(self.known)
        self._learn(data, hashes[fresh], place[fresh], starts[sample[fresh]], ends[sample[fresh]])
        known = np.searchsorted(self.known, hashes)[word]
        length = self.known_size[known]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.known_ids[ranges(self.known_at[known], length)], total[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, place: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Encode words not met before and keep their ids, in the order of their hashes."""
        size = end - begin
        ids, count = self._merge(data[ranges(begin, size)], size)
        at = np.cumsum(count) - count
        for text, number in self.special.items():
            for i in np.flatnonzero(size == len(text)):
                if data[begin[i]:end[i]].tobytes() == text:
                    ids[at[i]], count[i] = number, 1
        self.known_at = np.insert(self.known_at, place, at + len(self.known_ids))
        self.known_size = np.insert(self.known_size, place, count)
        self.known = np.insert(self.known, place, hashes)
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        size = self.spelled_size[ids]
        raw = self.spelled[ranges(self.spelled_at[ids], size)].tobytes()
        at = np.concatenate([[0], np.cumsum(size)])[offsets]
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Per document: its ids and the text they decode to.

    Takes ``doc_id`` and ``text``; a null text counts as empty, and repeated
    rows each come back. ``path`` is read here and sent to the tasks.
    """
    pairs = BytePairs(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column("text"))
            for a, b in slices(at, ENCODE_BYTES):
                ids, edge = pairs.encode(data[at[a]:at[b]], at[a:b + 1] - at[a])
                lists = pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), lists, pa.array(pairs.decode(ids, edge), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def digests(tokens: DataFrame) -> DataFrame:
    """Per document: its number of ids, and SHA-256 digests of ids and decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            data, edge = flat(batch.column("decoded"))
            texts = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(edge[:-1], edge[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests make whole results cheap to compare."""
    return digests(encoded(read_table(spark, root, "documents"), vocabulary_path()))
