"""Which tokens of two vocabularies cover the same text, and how often corpus-wide.

A byte-level vocabulary (A) and a sentencepiece vocabulary (B) cut the same bytes in
different places.  Both always cut where a space follows other characters, so a document is
aligned part by part, and a task aligns each distinct part once.  That happens in Arrow: token
lists are flattened, running sums of token sizes give the byte where each token ends, and a hash
join on those ends brings the cuts of both sides together.  Between two neighbouring cuts lie one
token of A and one of B, which are linked; where both sides cut, a group of tokens ends.

Links are counted by documents: tasks count with ``Table.group_by``, Spark adds their counts
up.  To weigh the links of each document, its distinct links go to the counts, in parts by
their A token.  A part's counts are few (a vocabulary bounds them), so they travel to as many
tasks as the links of the part fill, and a frequent token is no burden for one task.

Defined results: texts that are null, empty or not covered exactly by both vocabularies have no
tokens and zeros everywhere; special tokens are plain text; a repeated row counts as a document
of its own; a column of the input that has the name of a result column is replaced; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.byte_level import ByteLevel
from labelloop.llm.store import materialize
from labelloop.llm.words import SPACED_WORDS, TokenBytes, Words, ends_of, runs, slices
from labelloop.session import table

#: Counted id pairs in a part, about, and distinct links of documents that a task weighs, about.
PART_PAIRS, TASK_LINKS = 250_000, 1_000_000
STATISTICS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Pieces(TokenBytes):
    """A sentencepiece model inside a task."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        self.space = self.model.piece_to_id("▁")

    def encode_words(self, safe: list[str], alone: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every word starts with the space that the model adds itself."""
        found = [ids or [self.space] for ids in self.model.encode([w[1:] for w in chain(safe, alone)], num_threads=1)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found])


def _listed(ids: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of ``ids`` (as text) that stop at ``ends``, each joined to one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.cast(pa.string())), separator)


def align(a: pa.ListArray, b: pa.ListArray, size_a: pa.Array, size_b: pa.Array) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """Align token lists that cover the same bytes, list by list.

    Returns the links (place of the list, a, b), the groups of every list as text
    (``a1,a2|b1;a3|b2``), and their numbers.
    """
    sides = {}
    for name, lists, sizes in (("a", a, size_a), ("b", b, size_b)):
        ids = lists.flatten()
        # equal lists before make equal sums, so an end names its list too
        sides[name] = pa.table({"end": pc.cumulative_sum(sizes.take(ids)), name: ids, f"list_{name}": pc.list_parent_indices(lists)})
    cuts = sides["a"].join(sides["b"], "end", join_type="full outer", use_threads=False).sort_by("end")
    both = cuts.filter(pc.and_(pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"])))
    ends = both["end"].to_numpy()
    groups = pc.binary_join_element_wise(*(
        _listed(side[name].combine_chunks(), np.append(0, np.searchsorted(side["end"].to_numpy(), ends) + 1), ",") for name, side in sides.items()), "|")
    counts = np.bincount(both["list_a"].to_numpy(), minlength=len(a))
    links = pa.table({"list": pc.fill_null_backward(cuts["list_a"]), "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"])})
    return links, _listed(groups, ends_of(counts), ";"), counts


class Segments(Words):
    """Parts of texts with their links, groups and numbers of tokens."""

    def __init__(self, left: TokenBytes, right: TokenBytes):
        self.sides = left, right
        super().__init__(SPACED_WORDS)

    def forget(self) -> None:
        self.pairs, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups, self.numbers, self.good = [], np.empty((0, 3), np.int64), np.empty(0, bool)

    def learn(self, safe: list[str], alone: list[str]) -> None:
        whole = pa.array([w.encode() for w in chain(safe, alone)], pa.large_binary())
        found, good = [side.encode_words(safe, alone) for side in self.sides], np.ones(len(whole), bool)
        for side, (ids, counts) in zip(self.sides, found):
            spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(whole), [
                None, pa.py_buffer(ends_of(side.sizes[ids])[ends_of(counts)]), pa.py_buffer(side.joined(ids))])
            good &= pc.equal(spelt, whole).to_numpy(zero_copy_only=False)
        lists = [pa.ListArray.from_arrays(pa.array(ends_of(np.where(good, counts, 0)), pa.int32()), pa.array(ids[np.repeat(good, counts)])) for ids, counts in found]
        links, groups, n_groups = align(*lists, *(pa.array(side.sizes) for side in self.sides))
        self.pairs = np.concatenate((self.pairs, links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.bincount(links["list"].to_numpy(), minlength=len(whole)))))
        self.groups += groups.to_pylist()
        self.numbers = np.concatenate((self.numbers, np.column_stack([*(pc.list_value_length(x).to_numpy() for x in lists), n_groups])))
        self.good = np.concatenate((self.good, good))


def _aligned(batches: Iterator[pa.RecordBatch], spec: str, model: bytes, keep: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Statistics of every document, with its distinct links (``pairs``: A id, then B id, 32 bits each) and how often each occurs."""
    segments = Segments(ByteLevel(spec), Pieces(model))
    for part in slices(batches, "_body"):
        at, cuts = segments.places([f" {t}" if t else "" for t in part.column("_body").to_pylist()])
        texts = np.repeat(np.arange(part.num_rows), np.diff(cuts))
        # one part that is not covered takes all tokens from its document
        good = np.bincount(texts, ~segments.good[at], part.num_rows) == 0
        at, texts = at[good[texts]], texts[good[texts]]
        cuts = ends_of(np.bincount(texts, minlength=part.num_rows))
        numbers = np.diff(np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(segments.numbers[at], axis=0)))[cuts], axis=0)
        pairs, ends = runs(segments.pairs, segments.ends, at)
        n_links = np.diff(ends[cuts])
        distinct = pa.table({"text": np.repeat(np.arange(part.num_rows), n_links), "pair": pairs}).group_by(["text", "pair"], use_threads=False) \
            .aggregate([([], "count_all")]).sort_by("text")
        lists = pa.array(ends_of(np.bincount(distinct["text"].to_numpy(), minlength=part.num_rows)), pa.int32())
        listed, places = segments.groups, at.tolist()
        digests = [hashlib.sha256(";".join([listed[i] for i in places[a:b]]).encode()).hexdigest() if a < b else "" for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([
            *map(part.column, keep), *map(pa.array, numbers.T.copy()), pa.array(n_links), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(lists, distinct["pair"].combine_chunks()),
            pa.ListArray.from_arrays(lists, distinct["count_all"].cast(pa.int32()).combine_chunks())], names=[*keep, *names])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each pair."""
    for batch in batches:
        counts = pa.table({"pair": batch.column("pairs").flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["pair", "documents"]).to_batches()


def _dealt(batches: Iterator[pa.RecordBatch], parts: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """Links by part: a row holds those of a few hundred documents."""
    for batch in (b.slice(start, 300) for b in batches for start in range(0, b.num_rows, 300)):
        pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        rows = batch.column("_row").to_numpy()[pc.list_parent_indices(batch.column("pairs")).to_numpy()]
        part = (pairs >> 32) % parts
        order = np.argsort(part, kind="stable")
        ends = ends_of(np.bincount(part, minlength=parts))
        some = np.flatnonzero(np.diff(ends))
        at = pa.array(np.append(ends[some], len(order)), pa.int32())
        task = int(batch.column("_row")[0].as_py()) % 1_000_003 % tasks
        yield pa.RecordBatch.from_arrays([
            pa.array(some, pa.int64()), pa.array(np.full(len(some), task, np.int64)),
            *(pa.ListArray.from_arrays(at, pa.array(x[order])) for x in (rows, pairs, times))], names=["part", "task", "rows", "pairs", "times"])


def _packed(counts: pa.Table) -> pa.Table:
    """The counts of one part in one row, sorted by pair."""
    ordered = counts.sort_by("pair")
    return pa.table({"part": counts["part"][:1], **{c: pa.array([ordered[c].to_numpy()], pa.list_(pa.int64())) for c in ("pair", "documents")}})


def _weighed(links: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document, the links whose count is the highest of their A token, and the sum of all counts."""
    if not links.num_rows:
        return pa.table({"_row": pa.array([], pa.int64()), "best": pa.array([], pa.int64()), "total": pa.array([], pa.int64())})
    pair, documents = (pc.list_flatten(counts[c]).to_numpy() for c in ("pair", "documents"))
    first = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    highest = documents == np.repeat(np.maximum.reduceat(documents, first), np.diff(np.append(first, len(pair))))
    rows, pairs, times = (pc.list_flatten(links[c]).to_numpy() for c in ("rows", "pairs", "times"))
    at = np.searchsorted(pair, pairs)
    summed = pa.table({"_row": rows, "best": times * highest[at].astype(np.int64), "total": times * documents[at]}) \
        .group_by("_row", use_threads=False).aggregate([("best", "sum"), ("total", "sum")])
    return pa.table({"_row": summed["_row"], "best": summed["best_sum"], "total": summed["total_sum"]})


def align_documents(docs: DataFrame, spec: str, model: bytes, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies in every whole text.

    ``spec`` is a byte-level tokenizer definition, ``model`` a sentencepiece model.  Returns the
    documents (columns ``keep``, default all, with n_a, n_b, n_groups, n_links, groups_sha256,
    n_best, count_sum) and the counts: a_id, b_id and the number of documents that link them.
    """
    fields = f"{STATISTICS}, pairs array<long>, times array<int>"
    names = [field.split()[0] for field in fields.split(", ")]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [*names, "n_best", "count_sum"]]
    kinds = [f"`{c}` {docs.select(c).schema[0].dataType.simpleString()}" for c in keep]
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))  # two vocabulary files, of a fixed size
    aligned = materialize(docs.select(*keep, F.col(text).cast("string").alias("_body")).mapInArrow(
        lambda batches: _aligned(batches, *shared.value, keep, names), ", ".join([*kinds, fields])).withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(aligned.select("pairs").mapInArrow(_count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")), "link-counts")
    parts = 1 + counts.count() // PART_PAIRS
    tasks = 1 + (aligned.agg(F.sum(F.size("pairs"))).first()[0] or 0) // (TASK_LINKS * parts)
    packed = counts.withColumn("part", F.expr(f"shiftright(pair, 32) % {parts}")).groupBy("part").applyInArrow(
        _packed, "part long, pair array<long>, documents array<long>").withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1).cast("long"))))
    dealt = aligned.select("_row", "pairs", "times").mapInArrow(
        lambda batches: _dealt(batches, parts, tasks), "part long, task long, rows array<long>, pairs array<long>, times array<int>")
    weights = dealt.groupBy("part", "task").cogroup(packed.groupBy("part", "task")).applyInArrow(_weighed, "_row long, best long, total long") \
        .groupBy("_row").agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    documents = aligned.drop("pairs", "times").join(weights, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
    return documents, counts.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "documents")


def align_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of the byte-level and the sentencepiece vocabulary of the folder ``TOKENIZER_DIR`` in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return align_documents(table(spark, sf_dir, "documents"), spec.read(), model.read(), keep=["doc_id"])[0]
