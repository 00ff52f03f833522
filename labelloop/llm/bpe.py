"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A piece of text starts as single bytes.  The leaves of its segment tree hold the
merge rank of every adjacent pair, joined with the pair's place, and every inner
node the smaller of its children: the root is the leftmost pair of the lowest rank.
Merging it changes two neighbouring pairs, hence a logarithmic number of nodes, until
the root shows that no pair can merge.  The trees of many pieces lie side by side in
NumPy arrays and take their steps together, so a batch costs as many steps as its
longest piece has merges.

Reads the public ``tokenizer.json`` format of byte-level BPE vocabularies.

Defined results: a null text is an empty one, without tokens; documents are encoded
one by one, whatever their length, so repeated rows repeat their result; a column of
the input that has the name of a result column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.session import table

NONE = np.iinfo(np.int64).max
#: Most pieces whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED = 300_000
#: Most leaves of the trees that are merged together.
LEAVES = 1 << 20
#: Fewer pieces than this are encoded one by one.
FEW = 16
SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern that byte-level vocabularies share.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter to byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of one vocabulary, and the pieces encoded so far."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in special}
        self.token_bytes |= {i: token.encode() for token, i in special.items()}
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.known: dict[str, tuple[int, ...]] = {}
        self.merges: dict[int, tuple[int, int]] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, ``NONE`` where the pair never merges."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of non-empty pieces that lie under trees of one size."""
        longest = max(map(len, pieces))
        width = 1 << max(1, (longest - 1).bit_length())
        shift = width.bit_length()
        rows = np.arange(len(pieces))
        # two spare places at the end take what a merge at the border reads and writes
        ids = np.full((len(pieces), width + 2), -1, np.int64)
        lengths = np.array([len(p) for p in pieces])
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 3), width), (len(pieces), 1))
        before = np.tile(np.arange(-1, width + 1), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), NONE)

        def leaf(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks == NONE, NONE, (np.minimum(ranks, NONE >> shift) << shift) | at)
        tree[:, width:] = leaf(self.rank(ids[:, :width], ids[:, 1:width + 1]), np.arange(width))
        size = width
        while size > 1:
            tree[:, size // 2:size] = np.minimum(tree[:, size:2 * size:2], tree[:, size + 1:2 * size:2])
            size //= 2

        def put(r: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[r, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] != NONE]):
            best = tree[rows, 1]
            at = best & ((1 << shift) - 1)
            gone = after[rows, at]
            ids[rows, at] = self.merged[best >> shift]
            ids[rows, gone] = -1
            right = after[rows, gone]
            after[rows, at] = right
            before[rows, right] = at
            put(rows, gone, np.full(len(rows), NONE))
            put(rows, at, leaf(self.rank(ids[rows, at], ids[rows, right]), at))
            left = before[rows, at]
            some = left >= 0
            if some.any():
                r, a, l = rows[some], at[some], left[some]
                put(r, l, leaf(self.rank(ids[r, l], ids[r, a]), l))
        kept = ids >= 0
        ends = np.cumsum(kept.sum(axis=1))
        flat = ids[kept].tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece, by the same steps on plain lists: faster than NumPy where few pieces are as long."""
        if not self.merges:
            self.merges = {pair: (rank, int(self.merged[rank])) for pair, rank in zip(self.pairs.tolist(), self.ranks.tolist())}
        n, merges = len(piece), self.merges
        width = 1 << max(1, (n - 1).bit_length())
        ids, after, before = [*map(self.first.tolist().__getitem__, piece), -1], [*range(1, n + 1), n], [*range(-1, n)]
        tree = [NONE] * (2 * width)

        def leaf(at: int) -> int:
            merge = merges.get(ids[at] << 32 | ids[after[at]]) if after[at] < n else None
            return merge[0] << 32 | at if merge else NONE

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
        tree[width:width + n] = map(leaf, range(n))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NONE:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            ids[at] = merges[ids[at] << 32 | ids[gone]][1]
            ids[gone], after[at] = -1, after[gone]
            before[after[gone]] = at
            put(gone, NONE)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return tuple(i for i in ids if i >= 0)

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen before, those of similar length together."""
        new = sorted(((p.encode("utf-8", "replace"), p) for p in pieces if p not in self.known), key=lambda x: len(x[0]))
        start = 0
        while start < len(new):
            width = 1 << max(1, (len(new[start][0]) - 1).bit_length())
            end = start + 1
            while end < len(new) and len(new[end][0]) <= width and (end - start) * width < LEAVES:
                end += 1
            chunk = new[start:end]
            encoded = map(self.encode_piece, (b for b, _ in chunk)) if len(chunk) < FEW else self.encode_pieces([b for b, _ in chunk])
            self.known.update(zip([p for _, p in chunk], encoded))
            start = end

    def split(self, text: str) -> list[str]:
        """The pieces of a text that merges never cross; special tokens are pieces of their own."""
        if not self.marks or not self.marks.search(text):
            return SPLIT.findall(text)
        return list(chain.from_iterable([part] if part in self.special else SPLIT.findall(part) for part in self.marks.split(text)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; the strings of special tokens become those tokens."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((token, (i,)) for token, i in self.special.items())
        pieces = [self.split(text) for text in texts]
        self.learn(set(chain.from_iterable(pieces)))
        return [list(chain.from_iterable(map(self.known.__getitem__, part))) for part in pieces]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


SPLIT = regex.compile(PIECES)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file (a megabyte or two); only Spark's driver needs the file."""
    with open(path.removeprefix("file://"), encoding="utf-8") as content:
        return content.read()


def _per_document(docs: DataFrame, content: str, text: str, digest: bool, keep: list[str] | None) -> DataFrame:
    shape = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "n_tokens long, ids array<int>"
    results = [field.split()[0] for field in shape.split(", ")]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results]
    rows = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_body"))
    shared = docs.sparkSession.sparkContext.broadcast(content)  # one file of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = []
                for ids in vocabulary.encode(part.column("_body").to_pylist()):
                    if digest:
                        listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
                        found.append((len(ids), listed, hashlib.sha256(vocabulary.decode(ids).encode()).hexdigest()))
                    else:
                        found.append((len(ids), ids))
                kinds = [pa.int64(), pa.string(), pa.string()] if digest else [pa.int64(), pa.list_(pa.int32())]
                columns = [part.column(c) for c in keep] + [pa.array(c, t) for c, t in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *results])
    fields = [docs.select(*keep).schema[c].simpleString().split(":", 1) for c in keep]
    return rows.mapInArrow(run, ", ".join([f"`{name}` {kind}" for name, kind in fields] + [shape]))


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with n_tokens and the token ids of every whole text."""
    return _per_document(docs, read_vocabulary(vocabulary), text, False, keep)


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode every whole text: columns ``keep`` with n_tokens and the digests of ids and decoded text."""
    return _per_document(docs, read_vocabulary(vocabulary), text, True, keep)


def round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of all documents with the vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(table(spark, sf_dir, "documents"), vocabulary, keep=["doc_id"])
