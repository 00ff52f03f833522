"""Documents whose sets of word n-grams are similar, and the groups that such links form.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Only a few candidate pairs are compared, found through token prefixes:

1. Documents with equal sets form one class; the class goes on as a single document.
2. Every shingle is counted over all classes.  A shingle that one class holds cannot be
   shared, so only shared shingles return to their classes.
3. Each class orders its shingles from rare to frequent.  The first shingle that two
   similar sets share lies in a short prefix of both; where it is rare, both are indexed
   under it.  Where it is frequent, all that they share is frequent.  Then the prefix is
   extended and pairs of neighbouring frequent shingles are indexed: the two sets differ in
   fewer places than the prefix has neighbours, so they have such a pair in common.
4. Classes that meet in an index entry form a cluster.  Clusters are compared exactly and
   in blocks, as products of membership matrices, so a large group of near copies is spread
   over many tasks.  A task returns its link counts and a tree of links, never all pairs.

Shingles travel as binary arrays that NumPy counts and compares inside tasks.

Defined results: words are separated by ASCII white space, and A-Z count as a-z; a text with
fewer words than a shingle has its whole sequence as one; null and blank texts have an empty
set and link with nothing; repeated rows fall in one class; a null id is never the smallest
unless a group has no other; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.store import materialize
from labelloop.session import table

#: A shingle that more classes hold is frequent, and indexed in pairs only.
FREQUENT = 32
#: Classes in a block of a cluster, about, and shingles that a comparison takes at a time.
BLOCK, COLUMNS = 1500, 4096
#: Shingles that a counting task takes in, about.
TASK_SHINGLES = 2_000_000
#: Odd multipliers of the rolling hash.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * BASE
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    def table_of(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return table_of(int(BASE)), table_of(pow(int(BASE), -1, 1 << 64))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; the tables fit the longest text so far."""
    global _longest
    _longest = max(_longest, 1 << length.bit_length())
    return _power_tables(_longest)


_longest = 1 << 16


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    blank = np.concatenate(([True], BLANK[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # a word's hash: the sum of its byte codes times powers of the base, freed of its place in the text
    powers, inverse = _powers(len(data) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE[data] * powers[:len(data)], dtype=np.uint64)))
    words = _mixed((total[ends] - total[starts]) * inverse[starts])
    width = min(size, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = _mixed(grams + words[i:len(words) - width + 1 + i] * np.uint64(2 * i + 3))
    return np.unique(grams)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size of every set, and a hash that equal sets share."""
    for batch in batches:
        sets = [shingle_set(t, size) for t in batch.column("body").to_pylist()]
        signs = [int((_mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(s) for s in sets], pa.int64()), pa.array(signs, pa.int64())],
                                         names=[*batch.schema.names, "n_shingles", "class"])


def _deal(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Send every shingle to the task that counts it: one row for each part, with all documents of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            piece = batch.slice(start, 2000)
            sets = [shingle_set(t, size) for t in piece.column("body").to_pylist()]
            if not sets:
                continue
            owners = np.repeat(piece.column("class").to_numpy(zero_copy_only=False), [len(s) for s in sets])
            sizes = np.repeat(np.array([len(s) for s in sets], np.int32), [len(s) for s in sets])
            hashes = np.concatenate(sets)
            part = (hashes >> np.uint64(40)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in range(parts):
                mine = order[cuts[p]:cuts[p + 1]]
                if len(mine):
                    first = np.flatnonzero(np.concatenate(([True], owners[mine][1:] != owners[mine][:-1])))
                    runs = np.diff(np.append(first, len(mine))).astype(np.int32)
                    low = np.ascontiguousarray(hashes[mine].view(np.uint8).reshape(-1, 8)[:, :6])
                    rows.append((p, owners[mine][first].tobytes(), sizes[mine][first].tobytes(), runs.tobytes(), low.tobytes()))
            yield from _table(rows, ["part", "owners", "sizes", "runs", "hashes"]).to_batches()


def _count(key: tuple, rows: pa.Table, parts: int) -> pa.Table:
    """The shared shingles of one part with the number of classes that hold each, on their way back to the classes:

    one row for each group of classes, with an entry for every (class, shingle)."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    runs = joined("runs", np.int32)
    owners, sizes = np.repeat(joined("owners", np.int64), runs), np.repeat(joined("sizes", np.int32), runs)
    hashes = np.zeros((len(owners), 8), np.uint8)
    hashes[:, :6] = joined("hashes", np.uint8).reshape(-1, 6)
    hashes = hashes.view(np.uint64).ravel()
    order = np.argsort(hashes)
    first = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    counts = np.diff(np.append(first, len(order)))
    shared = np.repeat(counts > 1, counts)
    order, held = order[shared], np.repeat(counts, counts)[shared]
    # the part is needed to tell hashes of different parts apart
    full = hashes[order] | (np.uint64(key[0].as_py() & 0xFFFF) << np.uint64(48))
    group = owners[order] % parts
    by = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[by], np.arange(parts + 1))
    out = [(g, *(column[by[a:b]].tobytes() for column in (owners[order], sizes[order], full, held.astype(np.int32))))
           for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return _table(out, ["group", "owners", "sizes", "hashes", "held"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.int32()] + [pa.binary()] * (len(names) - 1)
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))})


def _gather(key: tuple, rows: pa.Table) -> pa.Table:
    """One row per class with all its shared shingles."""
    owners, sizes, hashes, held = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in (
        ("owners", np.int64), ("sizes", np.int32), ("hashes", np.uint64), ("held", np.int32)))
    order = np.argsort(owners, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], np.diff(owners[order]) != 0)))
    ends = np.append(first[1:], len(order))
    return pa.table({"class": pa.array(owners[order][first], pa.int64()), "n": pa.array(sizes[order][first], pa.int32()),
                     "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in zip(first, ends)], pa.binary()),
                     "held": pa.array([held[order[a:b]].tobytes() for a, b in zip(first, ends)], pa.binary())})


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Index entries of every class: rare shingles, and neighbouring frequent ones of the extended prefix."""
    for batch in batches:
        entries, classes = [np.empty(0, np.uint64)], []
        for c, n, hashes, held in zip(*(batch.column(k).to_pylist() for k in ("class", "n", "hashes", "held"))):
            h, f = np.frombuffer(hashes, np.uint64), np.frombuffer(held, np.int32)
            order = np.lexsort((h, f))
            h, f = h[order], f[order]
            alone = n - len(h)  # shingles of this class only: they come first in every order
            prefix = n - -(-percent * n // 100) + 1 - alone
            if prefix < 1:
                continue
            often = h[:max(0, 2 * ((100 - percent) * n // percent) + 2 - alone)][f[:max(0, 2 * ((100 - percent) * n // percent) + 2 - alone)] > FREQUENT]
            keys = np.concatenate((h[:prefix][f[:prefix] <= FREQUENT], _mixed(often[:-1] * np.uint64(3) + often[1:])))
            entries.append(keys)
            classes.append(np.full(len(keys), c, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64), pa.int64()),
                                          pa.array(np.concatenate([np.empty(0, np.int64), *classes]), pa.int64())], names=["entry", "class"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    names, places = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    total = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(places, kind="stable")
    cuts = np.searchsorted(places[order], np.arange(0, len(names) + COLUMNS, COLUMNS))
    for start, a, b in zip(range(0, len(names), COLUMNS), cuts, cuts[1:]):
        member = np.zeros((len(left) + len(right), min(COLUMNS, len(names) - start)), np.float32)
        member[rows[order[a:b]], places[order[a:b]] - start] = 1
        total += member[:len(left)] @ member[len(left):].T
    return total


def _compare(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the two blocks of every cluster in ``rows``: per class how many documents it links with,

    and a tree of links (``other`` is the smallest class that it reaches within the two blocks)."""
    out: dict[str, list] = {"class": [], "other": [], "links": []}
    cluster, low, high, block, names, sizes, copies = (rows.column(k).to_numpy() for k in ("cluster", "low", "high", "block", "class", "n", "copies"))
    hashes = rows.column("hashes").to_pylist()
    order = np.lexsort((block, high, low, cluster))
    cuts = np.flatnonzero(np.any([np.diff(x[order]) != 0 for x in (cluster, low, high)], axis=0)) + 1
    for at in np.split(order, cuts) if len(order) else []:
        sets = [np.frombuffer(hashes[i], np.uint64) for i in at]
        same = low[at[0]] == high[at[0]]
        middle = len(at) if same else int(np.searchsorted(block[at], high[at[0]]))
        if not same and middle in (0, len(at)):
            continue
        left, right = np.arange(middle), np.arange(len(at)) if same else np.arange(middle, len(at))
        both = _overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        union = sizes[at][left][:, None].astype(np.int64) + sizes[at][right] - both
        linked = (100 * both >= percent * union) & (left[:, None] != right)
        reach = names[at].copy()
        while True:
            before = reach.copy()
            top = np.iinfo(np.int64).max
            reach[left] = np.minimum(reach[left], np.where(linked, reach[right], top).min(axis=1))
            reach[right] = np.minimum(reach[right], np.where(linked, reach[left][:, None], top).min(axis=0))
            if (before == reach).all():
                break
        links = np.zeros(len(at), np.int64)
        links[left] += linked @ copies[at][right]
        if not same:
            links[right] += copies[at][left] @ linked
        some = links > 0
        out["class"] += names[at][some].tolist()
        out["other"] += reach[some].tolist()
        out["links"] += links[some].tolist()
    return pa.table(out, schema=pa.schema([(k, pa.int64()) for k in out]))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is the smallest node of its component.

    Every round moves a node's larger neighbours, then its smaller ones, to the smallest
    node around, which needs about as many rounds as the logarithm of the longest path.
    """
    def size(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = size(edges)
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")) \
            .select("e.*").filter("a <> b").distinct()
        edges = materialize(small, "links")
        if (now := size(edges)) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by links between sets of word ``size``-grams that are at least ``percent`` % similar.

    One row per row of ``docs``: the key, n_shingles, component_id (the smallest key that
    links reach), n_links (documents it links with, equal sets included).
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.mapInArrow(lambda b: _sign(b, size), f"id {kind}, body string, n_shingles long, class long")
    signed = materialize(texts.drop("body"), "ngram-signed")
    classes = materialize(signed.filter("class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n")), "ngram-classes")
    parts = 1 + int((classes.agg(F.sum("n")).first()[0] or 0) // TASK_SHINGLES)
    # one text of every class goes on, and is never written
    dealt = texts.filter("class IS NOT NULL").groupBy("class").agg(F.first("body").alias("body")).mapInArrow(
        lambda b: _deal(b, size, parts), "part int, owners binary, sizes binary, runs binary, hashes binary")
    counted = dealt.groupBy("part").applyInArrow(lambda key, rows: _count(key, rows, parts), "group int, owners binary, sizes binary, hashes binary, held binary")
    sets = materialize(counted.groupBy("group").applyInArrow(_gather, "class long, n int, hashes binary, held binary"), "ngram-sets")
    entries = materialize(sets.mapInArrow(lambda b: _index(b, percent), "entry long, class long"), "ngram-index")
    hubs = entries.groupBy("entry").agg(F.min("class").alias("hub"), F.max("class").alias("last")).filter("hub < last").drop("last")
    clusters = connected(entries.join(hubs, "entry").select(F.col("class").alias("a"), F.col("hub").alias("b")))
    members = materialize(clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()), "ngram-clusters")
    blocks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "root").withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int")) \
        .join(classes.select(F.col("class").alias("node"), "copies"), "node").join(sets.select(F.col("class").alias("node"), "n", "hashes"), "node")
    cells = placed.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        F.col("root").alias("cluster"), F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block",
        F.col("node").alias("class"), "n", "copies", "hashes")
    # small clusters share a task, a pair of blocks of a large one has its own
    cells = cells.withColumn("cell", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(64 * parts)))
    links = materialize(cells.groupBy("cell").applyInArrow(lambda t: _compare(t, percent), "class long, other long, links long"), "ngram-links")
    roots = connected(links.select(F.col("class").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    known = classes.select("class", "least", "copies").join(roots.withColumnRenamed("node", "class"), "class", "left") \
        .join(counts, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = known.groupBy("root").agg(F.min("least").alias("component"))
    known = materialize(known.join(smallest, "root").select("class", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "ngram-known")
    return signed.join(known, "class", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near copies: that with the smallest key.

    A text's hash tells documents with the same key, or with none, apart, so each is judged alone.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("_gone"), F.xxhash64(text).alias("_mark"))
    linked = materialize(link_documents(docs.select(row.alias("_row"), text), key="_row", text=text), "copies")
    gone = linked.filter(~F.col("_row").eqNullSafe(F.col("component_id"))).select("_row._gone", "_row._mark").distinct()
    kept = docs.join(gone, F.col(key).eqNullSafe(F.col("_gone")) & (F.xxhash64(text) == F.col("_mark")), "left_anti")
    repeated = not linked.groupBy("_row").count().filter("count > 1").isEmpty()
    return kept.dropDuplicates([key, text]) if repeated else kept


def link_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their word 4-grams."""
    return link_documents(table(spark, sf_dir, "documents"), size=4, percent=85)
