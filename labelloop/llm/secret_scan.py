"""Secrets in text, judged by who holds them across the corpus.

Assignments to password-like names, access key ids and long hexadecimal strings
are always reported.  Other random-looking tokens are candidates: a token that many
owners hold in many repositories was copied from documentation or a template, one that
few hold looks like a live credential.  So every candidate's hash is counted by
distinct repositories and owners over all documents, and the verdict returns to
the documents that hold it.

Here a document stands for a repository and its source for the owner.

Defined results: a null text is an empty one; a null owner is an owner of its own;
without a repository, each different text counts as one; repeated rows repeat their result, and count as one repository; a column of the
input that has the name of a result column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.store import materialize
from labelloop.session import table

BASE_KINDS = ["assign", "access", "hex"]
#: Pattern, group whose length counts, and least length of each reported kind.
BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Candidates: whole tokens of any length from 20 characters; they must mix upper and lower case letters with digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", re.A)
#: A value that more owners than this hold, in more repositories than this, is an example that was copied around.
LIVE_OWNERS, LIVE_REPOSITORIES = 2, 2

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_hash", pa.int64())])
SPAN_SQL = "struct<kind:string,start:int,end:int,value_hash:bigint>"


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, hash of the value) of the reported kinds; offsets count code points."""
    found = []
    for kind, (pattern, group, least) in BASE.items():
        found += [(kind, m.start(), m.end(), _value_hash(m[group])) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return found


def candidate_spans(text: str, taken: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """Random-looking tokens outside the spans ``taken``."""
    found, order = [], sorted((a, b) for _, a, b, _ in taken)
    starts, reach = [a for a, _ in order], list(accumulate((b for _, b in order), max))

    def free(start: int, end: int) -> bool:
        """Of the spans that start before ``end``, none reaches beyond ``start``."""
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start
    for m in CANDIDATE.finditer(text):
        token = m[0]
        mixed = any(c.isdigit() for c in token) and token.lower() != token and token.upper() != token
        if mixed and len(set(token)) >= 12 and free(m.start(), m.end()):
            found.append(("random", m.start(), m.end(), _value_hash(token)))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base = [base_spans(text) for text in batch.column("body").to_pylist()]
        more = [candidate_spans(text, taken) for text, taken in zip(batch.column("body").to_pylist(), base)]
        spans = [[dict(zip(("kind", "start", "end", "value_hash"), s)) for s in row] for row in (a + b for a, b in zip(base, more))]
        kept = [name for name in batch.schema.names if name != "body"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(spans, pa.list_(SPAN))], names=[*kept, "spans"])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all), ``spans`` and ``live_spans`` of every document.

    ``spans``: the reported kinds, then the random tokens that look live.
    ``live_spans``: those of ``spans`` whose value is not spread over many owners and repositories.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("spans", "live_spans")]
    owned = F.coalesce(F.xxhash64(F.col(owner).cast("string")), F.lit(0))
    place = F.when(F.col(repository).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(repository))
    rows = docs.select(F.struct(*keep).alias("row"), place.alias("repository"), owned.alias("owner"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    shape = f"row {rows.schema['row'].dataType.simpleString()}, repository long, owner long, spans array<{SPAN_SQL}>"
    scanned = materialize(rows.mapInArrow(_scan, shape).withColumn("id", F.monotonically_increasing_id()), "secret-scan")
    held = scanned.select("id", "repository", "owner", F.explode("spans").alias("span"))
    # distinct holders first, so that a value found everywhere is spread by owner before it is counted
    holders = held.groupBy(F.col("span.value_hash").alias("value_hash"), "owner", "repository").agg(F.lit(1).alias("one")) \
        .groupBy("value_hash", "owner").agg(F.sum("one").alias("repositories"))
    ownership = holders.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    few = (F.col("owners") <= LIVE_OWNERS) | (F.col("repositories") <= LIVE_REPOSITORIES)
    live = materialize(ownership.filter(few).select("value_hash"), "secret-live")
    judged = held.join(live, held["span.value_hash"] == live["value_hash"]) \
        .groupBy("id").agg(F.collect_set("span.value_hash").alias("live"))
    alone = F.coalesce("live", F.array().cast("array<bigint>"))
    judged = materialize(judged, "secret-judged")
    joined = scanned.join(judged, "id", "left").withColumn("alone", alone)
    return joined.select("row.*", F.expr("filter(spans, s -> s.kind <> 'random' OR array_contains(alone, s.value_hash))").alias("spans"),
                         F.expr("filter(spans, s -> array_contains(alone, s.value_hash))").alias("live_spans"))


def without_live_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``[SECRET]``; copied examples stay."""
    names = docs.columns
    found = find_secrets(docs, repository, owner, text)
    masked = F.expr(f"""aggregate(array_sort(transform(live_spans, s -> struct(s.start AS start, s.end AS end))),
        struct(0 AS at, '' AS out), (d, s) -> struct(greatest(d.at, s.end) AS at,
            IF(s.start < d.at, d.out, concat(d.out, substring(`{text}`, d.at + 1, s.start - d.at), '[SECRET]')) AS out),
        d -> concat(d.out, substring(`{text}`, d.at + 1, length(`{text}`))))""")
    return found.withColumn(text, F.when(F.size("live_spans") > 0, masked).otherwise(F.col(text))).select(*names)


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, with the number that look live."""
    found = find_secrets(table(spark, sf_dir, "documents"), keep=["doc_id"])
    order = f"map('{BASE_KINDS[0]}', 0, '{BASE_KINDS[1]}', 1, '{BASE_KINDS[2]}', 2, 'random', 3)"
    listed = (f"array_join(transform(array_sort(transform(filter(spans, s -> {{}}), s -> struct(s.start AS a, {order}[s.kind] AS k, "
              "s.end AS b, s.kind AS kind))), s -> concat_ws(':', s.kind, s.a, s.b)), ',')")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("s.kind <> 'random'")), 256).alias("base_sha256"),
                        F.expr(listed.format("true")).alias("spans"), F.size("live_spans").cast("long").alias("n_live"))
