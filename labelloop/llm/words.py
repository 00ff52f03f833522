"""Token ids of whole texts from the ids of their distinct words.

Byte-pair pieces never cross the place where white space follows other characters, so a
text's ids are those of its words in a row.  A task encodes each distinct word once and
lays the ids of a batch together with NumPy, whatever library does the encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: The white space of Unicode, which split patterns write as a class.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the white space before it; white space at the end of a text is a word of its own.
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Words that begin with a plain space: other white space stays inside them.
SPACED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:(?! )[{SPACE}]+[^{SPACE}]*)*|[{SPACE}]+")
#: Words that are encoded as one text.
ROW = 100
#: Characters of words that a task remembers, about; the memory is emptied when it is full.
REMEMBERED = 4_000_000
#: Bytes of text that a task works on at a time, about.
SLICE = 2_000_000

#: Encodes distinct words, first those that may follow each other in a text, then the others: all ids in a row, and how many each word has.
Encoder = Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray]]


def ends_of(counts: np.ndarray) -> np.ndarray:
    """Running sums with a zero in front: where each of several runs starts and ends."""
    return np.concatenate((np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)))


def in_a_row(safe: list[str], alone: list[str], encode: Callable[[list[str]], list[list[int]]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words that may follow each other together, which is much faster than one by one.

    Their ids are told apart by bytes: ``sizes`` has the bytes of every token.
    """
    rows = ["".join(safe[i:i + ROW]) for i in range(0, len(safe), ROW)]
    ids = np.fromiter(chain.from_iterable(encode(rows + alone)), np.int32)
    cuts = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(w.encode()) for w in chain(safe, alone)])) + 1
    return ids, np.diff(cuts, prepend=0)


class TokenBytes:
    """The bytes that each token of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.sizes = np.array([len(b) for b in tokens], np.int64)
        self.table = pa.array(tokens, pa.large_binary())

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` in a row."""
        data = self.table.take(pa.array(ids)).buffers()[2]
        return np.frombuffer(data, np.uint8)[:int(self.sizes[ids].sum())] if data else np.empty(0, np.uint8)


class Words:
    """Distinct words that a task has met, each with a place; a subclass keeps what it learns about them."""

    def __init__(self, words: re.Pattern = WORDS):
        self.words = words
        self._start()

    def _start(self) -> None:
        self.place: dict[str, int] = {}
        self.size = 0
        self.forget()

    def forget(self) -> None:
        raise NotImplementedError

    def learn(self, safe: list[str], alone: list[str]) -> None:
        """Take in new words: those that may follow each other in a text, then the others."""
        raise NotImplementedError

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The places of all words of the texts in a row, and where each text starts and ends there."""
        if self.size > REMEMBERED:
            self._start()
        parts = [self.words.findall(text) for text in texts]
        if new := [w for w in set(chain.from_iterable(parts)) if w not in self.place]:
            safe = [w for w in new if w[0] == " " and not w[-1].isspace()]
            alone = [w for w in new if w[0] != " " or w[-1].isspace()]
            self.place.update(zip(chain(safe, alone), range(len(self.place), len(self.place) + len(new))))
            self.size += sum(map(len, new))
            self.learn(safe, alone)
        return np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64), ends_of([len(p) for p in parts])


def runs(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` at the places ``at``, one after the other, and where each starts and ends; ``ends`` cuts ``values`` into runs."""
    lengths = ends[at + 1] - ends[at]
    before = ends_of(lengths)
    return values[np.repeat(ends[at] - before[:-1], lengths) + np.arange(before[-1])], before


class WordIds(Words):
    """Ids of texts, from an encoder of words."""

    def __init__(self, encode: Encoder, words: re.Pattern = WORDS):
        self.encode = encode
        super().__init__(words)

    def forget(self) -> None:
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, safe: list[str], alone: list[str]) -> None:
        ids, counts = self.encode(safe, alone)
        self.ids, self.ends = np.concatenate((self.ids, ids)), np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))

    def flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many of them each text has."""
        at, cuts = self.places(texts)
        ids, before = runs(self.ids, self.ends, at)
        return ids, np.diff(before[cuts])


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE`` bytes of text; a longer text has one for itself."""
    for batch in batches:
        size = ends_of(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(size, size[start] + SLICE, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
