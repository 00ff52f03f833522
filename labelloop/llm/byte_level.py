"""Byte-level byte-pair encoding from a rank file, with the tokenizers library.

A rank file lists token bytes with their ranks, and a piece is encoded by merging the
neighbours whose joined bytes rank lowest.  The library wants letters and merges instead:

* every byte stands for one printable letter, so a token is a word of letters;
* for every token the one pair is found that can ever form it: the two tokens left when
  its bytes are merged by all lower ranks.  With those merges, in order of rank, the
  library takes the same steps as the ranks do, ties and overlaps included.

Tokens come with the characters they touch.  A character can be split across tokens; each
of them then points to it.  Decoding turns letters back into bytes and joins all of them
before it reads characters, so split characters return whole.

Defined results: a null text is an empty one, without tokens; strings of special tokens are
plain text; documents are encoded one by one, so repeated rows repeat their result; a column
of the input that has the name of a result column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.words import TokenBytes, WordIds, ends_of, in_a_row, slices
from labelloop.session import table

#: The split pattern that byte-level vocabularies share; merges never cross its matches.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> str:
    """The printable letter that stands for each byte: itself where it is visible, else one from 256 on."""
    hidden = iter(range(256, 512))
    return "".join(chr(b) if b in range(33, 127) or b in range(161, 256) and b != 173 else chr(next(hidden)) for b in range(256))


LETTERS = byte_letters()
#: Latin-1 text, which has one character for each byte, to letters and back.
TO_LETTERS, TO_BYTES = dict(enumerate(LETTERS)), {ord(c): b for b, c in enumerate(LETTERS)}


def letters(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_LETTERS)


def token_bytes(token: str) -> bytes:
    return token.translate(TO_BYTES).encode("latin-1")


def forming_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that merge into ``token``; None where lower ranks leave more than two."""
    limit, parts = ranks[token], [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def tokenizer_spec(ranks: dict[bytes, int], pattern: str = PIECES) -> str:
    """Definition of a tokenizer of the library that encodes as the ranks do."""
    pairs = (forming_pair(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1)
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": True, "vocab": {letters(t): r for t, r in ranks.items()},
                  "merges": [[letters(a), letters(b)] for a, b in filter(None, pairs)]}})


class ByteLevel(TokenBytes):
    """Encoder and decoder of one vocabulary inside a task; ``spec`` is a tokenizer definition in JSON."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        for token, i in vocabulary.items():
            tokens[i] = token.encode() if token in special else token_bytes(token)
        super().__init__(tokens)
        self.words = WordIds(self.encode_words)

    def encode_words(self, safe: list[str], alone: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return in_a_row(safe, alone, lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], self.sizes)


def touched_characters(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end (exclusive) that each token touches, for tokens of ``sizes`` bytes over UTF-8 ``data``."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(sizes)
    return character[ends - sizes], character[ends - 1] + 1


def _with_text(docs: DataFrame, text: str, keep: list[str] | None, results: str,
               work: Callable[[ByteLevel, pa.Array], list[pa.Array]], spec: str) -> DataFrame:
    names = [field.split()[0] for field in results.split(", ")]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one vocabulary file, of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteLevel(shared.value)
        for part in slices(batches, "_body"):
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *work(coder, part.column("_body"))], names=[*keep, *names])
    fields = [f"`{c}` {docs.select(c).schema[0].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_body")).mapInArrow(run, ", ".join([*fields, results]))


def _encoded(coder: ByteLevel, texts: pa.Array) -> list[pa.Array]:
    ids, counts = coder.words.flat(texts.to_pylist())
    ends = ends_of(counts)
    first, last = np.empty_like(ids), np.empty_like(ids)
    for a, b in zip(ends, ends[1:]):
        if a < b:
            first[a:b], last[a:b] = touched_characters(coder.joined(ids[a:b]), coder.sizes[ids[a:b]])
    return [pa.array(counts), *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (ids, first, last))]


def encode_documents(docs: DataFrame, spec: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with n_tokens, the ids of every whole text, and the characters each
    token touches (``starts`` to ``ends``, exclusive)."""
    return _with_text(docs, text, keep, "n_tokens long, ids array<int>, starts array<int>, ends array<int>", _encoded, spec)


def decode_documents(tokens: DataFrame, spec: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text of their ids; bytes that form no character become replacement characters."""
    shared = tokens.sparkSession.sparkContext.broadcast(spec)  # one vocabulary file, of a fixed size
    keep = [c for c in tokens.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteLevel(shared.value)
        for batch in batches:
            texts = [b"".join(map(coder.bytes.__getitem__, row or ())).decode("utf-8", "replace") for row in batch.column("_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(texts, pa.string())], names=[*keep, text])
    fields = [f"`{c}` {tokens.select(c).schema[0].dataType.simpleString()}" for c in keep]
    return tokens.select(*keep, F.col(ids).alias("_ids")).mapInArrow(run, ", ".join([*fields, f"`{text}` string"]))


def _digests(coder: ByteLevel, texts: pa.Array) -> list[pa.Array]:
    ids, counts = coder.words.flat(texts.to_pylist())
    data, ends, reach = coder.joined(ids), np.cumsum(counts), ends_of(coder.sizes[ids])
    wide = ids.astype("<u4")
    return [pa.array(counts), pa.array([hashlib.sha256(wide[b - n:b]).hexdigest() for n, b in zip(counts, ends)], pa.string()),
            pa.array([hashlib.sha256(data[reach[b - n]:reach[b]]).hexdigest() for n, b in zip(counts, ends)], pa.string())]


def round_trip(docs: DataFrame, spec: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode every whole text: columns ``keep`` with n_tokens and the SHA-256 of the ids
    (little-endian, 32 bits each) and of the decoded bytes."""
    return _with_text(docs, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests, spec)


def round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of all documents with the multilingual rank file in the folder ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return round_trip(table(spark, sf_dir, "documents"), tokenizer_spec(ranks), keep=["doc_id"])
