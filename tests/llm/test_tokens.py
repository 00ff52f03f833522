"""Byte-level encoding and the alignment of two vocabularies against their libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from labelloop.llm import alignment, byte_level, words

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, n_tokens string"
ODD = ["", None, "a", "aaaaa" * 60, "x  y\n\n \tz ", "日本語 👍🏽 é", "<|endoftext|> <s>", "▁ under", "ab" * 400, " ", "\x1c\x00", "plain words here",
       "plain words here", "word " * 30_000, "\n lines\n  more \n", "tail \n "]


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(" ab-='\n1é 日.👍🏽z▁") for _ in range(rng.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return byte_level.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def spec(ranks):
    return byte_level.tokenizer_spec(ranks)


def test_round_trip_takes_the_steps_of_the_ranks(spark, ranks, spec):
    rows = list(enumerate(ODD + texts(1, 2000)))
    reference = tiktoken.Encoding("reference", pat_str=byte_level.PIECES, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in byte_level.round_trip(docs, spec).collect()}
    for i, text in rows:
        ids = reference.encode_ordinary(text or "")
        assert (found[i]["n_tokens"], found[i]["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_tokens_point_to_the_characters_they_touch(spark, ranks, spec):
    docs = spark.createDataFrame([(1, "né 👍🏽日", "x"), (2, None, "x")], SCHEMA)
    encoded = byte_level.encode_documents(docs, spec)
    row, empty = sorted(encoded.collect(), key=lambda r: r["doc_id"])
    names = {i: t for t, i in ranks.items()}
    text, at = row["text"], 0
    where = [i for i, c in enumerate(text) for _ in c.encode()]
    for token, start, end in zip(row["ids"], row["starts"], row["ends"]):
        assert (start, end) == (where[at], where[at + len(names[token]) - 1] + 1)
        at += len(names[token])
    assert row["n_tokens"] == len(row["ids"]) > len(set(row["starts"]))  # a character is split across tokens
    assert (empty["n_tokens"], empty["ids"]) == (0, [])
    assert {r["doc_id"]: r["text"] for r in byte_level.decode_documents(encoded, spec).collect()} == {1: text, 2: ""}


def test_cut_characters_decode_to_replacement_characters(spark, spec, ranks):
    rows = spark.createDataFrame([([ranks["é".encode()[:1]], ranks[b"a"]],), (None,)], "ids array<int>")
    assert [r["text"] for r in byte_level.decode_documents(rows, spec).collect()] == ["�a", ""]


def test_empty_tables_give_no_rows(spark, spec):
    empty = spark.createDataFrame([], SCHEMA)
    assert byte_level.round_trip(empty, spec).collect() == []
    assert alignment.align_documents(empty, *vocabularies())[0].collect() == []


def vocabularies() -> tuple[str, bytes]:
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as model:
        return spec.read(), model.read()


def overlaps(a: list[bytes], b: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Places of overlapping tokens, and how many tokens of both sides lie before each common end."""
    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))
    left, right = spans(a), spans(b)
    links = [(i, j) for i, (s, e) in enumerate(left) for j, (t, f) in enumerate(right) if s < f and t < e]
    return links, [(i + 1, j + 1) for i, (_, e) in enumerate(left) for j, (_, f) in enumerate(right) if e == f]


@pytest.mark.parametrize("part, task", [(alignment.PART_PAIRS, alignment.TASK_LINKS), (50, 400)])
def test_alignment_matches_brute_force(spark, monkeypatch, part, task):
    monkeypatch.setattr(alignment, "PART_PAIRS", part)
    monkeypatch.setattr(alignment, "TASK_LINKS", task)
    rows = [(i, t) for i, t in enumerate([t for t in ODD if len(t or "") < 9000] + texts(2, 300))] + [(None, "plain words here"), (3, "aaaaa" * 60)]
    tokenizer, model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    tokenizer.encode_special_tokens = True
    names = {i: byte_level.token_bytes(t) for t, i in tokenizer.get_vocab().items() if not t.startswith("<|e")}

    def piece(i):
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
    expected, links_of, counts = [], [], Counter()
    for _, text in rows:
        full = f" {text or ''}"
        a, b = tokenizer.encode(full, add_special_tokens=False).ids, model.encode(text or "")
        left, right = [names[i] for i in a], [piece(i) for i in b]
        if not text or b"".join(left) != full.encode() or b"".join(right) != full.encode():
            expected.append((0, 0, 0, 0, ""))
            links_of.append([])
            continue
        links, ends = overlaps(left, right)
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in zip([(0, 0), *ends], ends)]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected.append((len(a), len(b), len(groups), len(links), hashlib.sha256(listed.encode()).hexdigest()))
        links_of.append([(a[i], b[j]) for i, j in links])
        counts.update(set(links_of[-1]))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    wanted = sorted((-1 if i is None else i, *e, sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links))
                    for (i, _), e, links in zip(rows, expected, links_of))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    found, totals = alignment.align_documents(docs, *vocabularies(), keep=["doc_id"])
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"], r["n_best"], r["count_sum"])
                  for r in found.collect()) == wanted
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in totals.collect()} == counts


def test_words_are_remembered_within_bounds(spec, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED", 10)
    coder = byte_level.ByteLevel(spec)
    for text in ("some words", "other words", "some words"):
        ids, counts = coder.words.flat([text])
        assert coder.joined(ids).tobytes() == text.encode() and counts.tolist() == [len(ids)]
        assert coder.words.size < 20
