"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every document has a place on a ring of ``RING`` arcs, and every shard owns
the arcs behind its virtual nodes.  A shard takes at most its capacity; what
overflows continues clockwise to the next shard with room.  Placement works on
the number of documents per arc, a table of at most ``RING`` rows whatever the
corpus holds, so only those counts reach the driver; documents then look up
their arc.

Defined results: null texts have no bytes; rows repeated with the same key and
text take one place each; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.session import table

#: Arcs of the ring: ranks are taken inside an arc, so a task sorts 1/16,384 of the documents.
RING = 16384
#: Virtual nodes of a shard.
VIRTUAL_NODES = 256
#: Repeated rows are dealt out in pieces of this many.
PIECE = 10_000


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node in ring order; a shard's nodes depend on its number only."""
    def place(s: int, v: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") % RING
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_arcs(counts: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Pieces (arc, first, last, shard, slot): ranks ``first`` to ``last`` - 1 of an arc go to ``shard``.

    ``slot`` is the place in the shard of the piece's first document.  Arcs are
    served in ring order; a full shard passes the rest clockwise.
    """
    nodes = ring_nodes(len(capacities))
    arcs = [a for a, _ in nodes]
    filled = [0] * len(capacities)
    pieces = []
    for arc in sorted(counts):
        first, total, i = 0, counts[arc], bisect_left(arcs, arc)
        while first < total:
            shard = nodes[i % len(nodes)][1]
            took = min(total - first, capacities[shard] - filled[shard])
            if took > 0:
                pieces.append((arc, first, first + took, shard, filled[shard]))
                filled[shard] += took
                first += took
            i += 1
    return pieces


def capacities(total: int, shards: int, slack: float = 0.0) -> list[int]:
    """Most documents each shard takes: the mean times 1 + ``slack``; without slack the counts differ by one at most."""
    if slack:
        return [int(total * (1 + slack) / shards) + 1] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Give every row of ``docs`` a shard and a gapless slot in it.

    Columns: the key, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot.
    ``slack`` trades balance for movement: the more room shards have, the fewer
    documents move when a shard is added.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).cast("long").alias("text_crc32"))
    spot = F.xxhash64("key")
    rows = rows.groupBy("key", "size", "text_crc32").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("arc", F.pmod(spot, F.lit(RING)).cast("int"))
    counts = {r["arc"]: r["n"] for r in rows.groupBy("arc").agg(F.sum("n").alias("n")).collect()}  # RING rows at most
    pieces = place_arcs(counts, capacities(sum(counts.values()), shards, slack))
    plan = spark.createDataFrame(pieces, "arc int, first long, last long, shard int, slot long") \
        .groupBy("arc").agg(F.collect_list(F.struct("first", "last", "shard", "slot")).alias("pieces"))
    before = Window.partitionBy("arc").orderBy(spot, "key", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranked = ranked.withColumn("piece", F.explode(F.expr(f"sequence(0L, n - 1, {PIECE}L)")))
    ranked = ranked.withColumn("rank", F.explode(F.expr(f"sequence(start + piece, start + least(piece + {PIECE}, n) - 1)")))
    placed = ranked.join(F.broadcast(plan), "arc").withColumn(  # RING rows at most
        "at", F.expr("filter(pieces, p -> p.first <= rank AND rank < p.last)[0]"))
    return placed.select(F.col("key").alias(key), "size", "text_crc32", F.col("at.shard").alias("shard"),
                         (F.col("at.slot") + F.col("rank") - F.col("at.first")).alias("slot"))


def shard_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over eight shards whose counts differ by one at most."""
    placed = assign_shards(table(spark, sf_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
