"""Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows are leaves.  Within a group (a language) they stand in order of their key; every eight
neighbours become one node, level by level, until one is left, and the groups' last nodes
become the root in the same way.  A row's proof lists the siblings on its way to the root.

Trees are processed time-forward.  A priority queue ordered by node label (level, place) hands
the digests of children to their parent just when it is due; the same sweep in reverse hands
every node's proof down to its children.  The queue that no memory could hold is Spark's sorted
exchange: each round takes blocks of 4,096 neighbours, a task runs the queue of one block, and
the blocks' digests are the leaves of the next round.  So no task holds more than a block, however
large a group is, and a round has 4,096 times fewer nodes than the one before.

Defined results: a digest covers each column as ``-`` for null, else its size in bytes, a colon and
its text, so null, empty and shifted values differ; a null group comes first, like null keys;
rows that share a key stand in order of their digests; a lone row is its own group digest; an empty
table gives no rows; a column of the input that has the name of a result column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.llm.store import materialize
from labelloop.session import table

#: Children of a node, and levels that one round climbs: a task holds 8 ** 4 nodes of a block.
WIDTH, LEVELS = 8, 4
PATH = "array<struct<left string, right string>>"
RESULTS = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each with its size in front."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def sweep(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Climb from the leaves of a block until one node is left, ``levels`` levels at least.

    Returns its digest and all runs of siblings (level, parent's place, digests) in the order of their labels.
    """
    queue, runs = [(0, place, leaf) for place, leaf in enumerate(digests)], []
    while len(queue) > 1 or queue[0][0] < levels:
        level, parent, run = queue[0][0], queue[0][1] // WIDTH, []
        while queue and queue[0][0] == level and queue[0][1] // WIDTH == parent:
            run.append(heappop(queue)[2])
        runs.append((level, parent, run))
        heappush(queue, (level + 1, parent, digest(run)))
    return queue[0][2], runs


def reversed_sweep(runs: list[tuple[int, int, list[str]]], path: tuple) -> list[tuple]:
    """Hand the block's ``path`` to the root down to its leaves.

    A path is a chain: the siblings to the left, those to the right, and the parent's path.
    """
    if not runs:
        return [path]
    due = {(runs[-1][0] + 1, 0): path}
    for level, parent, run in reversed(runs):
        above = due.pop((level + 1, parent))
        for i in range(len(run)):
            due[level, parent * WIDTH + i] = ("".join(run[:i]), "".join(run[i + 1:]), above)
    return [due[0, i] for i in range(len(due))]


def steps(path: tuple) -> list[tuple[str, str]]:
    """The siblings on the way to the root, from below."""
    out = []
    while path:
        left, right, path = path
        out.append((left, right))
    return out


def fold(leaf: str, siblings: Iterable[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings of its proof."""
    for left, right in siblings:
        leaf = digest((left, leaf, right))
    return leaf


def _least(nodes: pa.Table, levels: int) -> int:
    """A block climbs all levels of a round where its tree has other blocks, else only until one node is left."""
    return levels if nodes["n"][0].as_py() > WIDTH ** levels else 0


def _climb(nodes: pa.Table, levels: int) -> pa.Table:
    top, _ = sweep(nodes.sort_by("place")["digest"].to_pylist(), _least(nodes, levels))
    first = nodes.slice(0, 1)
    return pa.table({"tree": first["tree"], "place": first["block"], "n": [-(-first["n"][0].as_py() // WIDTH ** levels)], "digest": [top]})


def _paths(nodes: pa.Table, above: pa.Table, levels: int) -> tuple[pa.Table, list[tuple]]:
    """A block's nodes in order, each with its path; ``above`` has the path of the block."""
    nodes, path = nodes.sort_by("place"), ()
    for step in reversed(above["path"][0].as_py() if above.num_rows else []):
        path = (step["left"], step["right"], path)
    return nodes, reversed_sweep(sweep(nodes["digest"].to_pylist(), _least(nodes, levels))[1], path)


def _descend(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    nodes, paths = _paths(nodes, above, levels)
    rows = [[{"left": left, "right": right} for left, right in steps(p)] for p in paths]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(rows, kind)})


def _prove(leaves: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    leaves, paths = _paths(leaves, above, levels)
    ways = [steps(p) for p in paths]
    return pa.table({
        "row": leaves["row"], "tree": leaves["tree"], "leaf": leaves["digest"],
        "proof_sha256": [digest(left + right for left, right in way) for way in ways],
        "folded_root": [fold(seen, way) for seen, way in zip(leaves["seen"].to_pylist(), ways)]})


def _placed(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place`` (from 0, in ``order``) and ``n``, the size of the tree, to the nodes of every tree."""
    ranged = materialize(nodes.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()).withColumn("_one", F.lit(1)), name)
    ranked = bucketed_running_sum(ranged, ["tree"], "_range", [F.col(c) for c in order], ["_one"])
    return ranked.withColumn("place", F.col("_one_cum") - 1).drop("_one", "_one_cum", "_range") \
        .join(ranged.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "tree")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of every round, up to one for each tree."""
    block = F.floor(F.col("place") / WIDTH ** levels)
    rounds = [materialize(nodes.withColumn("block", block), "manifest-nodes")]
    while not rounds[-1].filter("n > 1").isEmpty():
        climbed = rounds[-1].select("tree", "place", "n", "digest", "block").groupBy("tree", "block").applyInArrow(
            lambda t: _climb(t, levels), "tree string, place long, n long, digest string")
        rounds.append(materialize(climbed.withColumn("block", block), "manifest-nodes"))
    return rounds


def _handed_down(rounds: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """Paths of the second round's nodes, from those of the last round."""
    for nodes in reversed(rounds[1:-1]):
        paths = nodes.groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(
            lambda t, above: _descend(t, above, levels), f"tree string, place long, path {PATH}")
    return paths


def manifest(docs: DataFrame, columns: list[str], group: str, key: str, seen: dict[str, Column] | None = None,
             keep: list[str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Digests and proofs of all rows of ``docs``, over ``columns``, with one tree for each ``group`` in order of ``key``.

    ``seen`` gives the values of some columns as a copy under test has them.  Returns the columns
    ``keep`` (default: all) with leaf, subroot (of the group), root, proof_sha256 (digest of all
    siblings), folded_root (from the row as seen and its proof) and verified (whether that is the root).
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in RESULTS]
    # "0" stands for a null group and comes before all others
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaf = leaf_digest(F.col(c) for c in columns)
    copy = leaf_digest((seen or {}).get(c, F.col(c)) for c in columns) if seen else leaf
    leaves = materialize(docs.select(F.struct(*keep).alias("row"), tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), copy.alias("seen")), "manifest-leaves")
    trees = _rounds(_placed(leaves, ["key", "digest"], "manifest-order").drop("key"), levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _rounds(_placed(subroots, ["group"], "manifest-groups"), levels)
    whole = top[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(PATH).alias("path"))
    above = _handed_down([top[0], *top], whole, levels)
    ways = materialize(top[0].select("group", "place", F.col("digest").alias("subroot")).join(above.select("place", "path"), "place"), "manifest-ways")
    blocks = _handed_down(trees, ways.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path"), levels)
    row = leaves.schema["row"].dataType.simpleString()
    proved = trees[0].select("row", "tree", "place", "n", "digest", "seen", "block").groupBy("tree", "block").cogroup(blocks.groupBy("tree", "place")).applyInArrow(
        lambda t, above: _prove(t, above, levels), f"row {row}, tree string, leaf string, proof_sha256 string, folded_root string")
    last = top[-1].first()
    root = F.lit(last["digest"] if last else None).cast("string")
    return proved.join(ways.select(F.col("group").alias("tree"), "subroot"), "tree") \
        .select("row.*", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def prove_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every third document lost its capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    changed = F.when(hit, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return manifest(table(spark, sf_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], group="lang", key="doc_id",
                    seen={"text": changed}, keep=["doc_id"])
