"""The Merkle manifest against a plain recursive tree.  All rows are made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from labelloop.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root and, for every leaf, the siblings to its left and right on each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for way, i in zip(ways, at):
            way.append((runs[i // 8][:i % 8], runs[i // 8][i % 8 + 1:]))
        nodes, at = [h(*run) for run in runs], [i // 8 for i in at]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([leaf(r[:5]) for r in groups[g]]) for g in order}
    root, outer = tree([inner[g][0] for g in order])
    out = []
    for g, upper in zip(order, outer):
        for row, way in zip(groups[g], inner[g][1]):
            seen = row[:5]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                seen = (*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))
            folded = leaf(seen)
            for left, right in way + upper:
                folded = h(*left, folded, *right)
            proof = h(*(d for left, right in way + upper for d in left + right))
            out.append((str(row[0]), leaf(row[:5]), inner[g][0], root, proof, folded, folded == root))
    return sorted(out)


def found(spark, rows, levels=manifest.LEVELS):
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    seen = F.when(hit, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    result = manifest.manifest(docs, COLUMNS, "lang", "doc_id", {"text": seen}, levels=levels)
    assert result.columns == [*COLUMNS, *manifest.RESULTS]
    return sorted((str(r["doc_id"]), *(r[c] for c in manifest.RESULTS[:3]), r["proof_sha256"], r["folded_root"], r["verified"]) for r in result.collect())


@pytest.mark.parametrize("levels", [1, manifest.LEVELS])
def test_digests_and_proofs_match_a_recursive_tree(spark, levels):
    langs = [None, "", "de", "en", "é", "z", "zz", "a", "b", "c"]
    rows = [(i * 7 % 1009, f"s{i % 3}", "en" if i % 3 else langs[i % 7], i, f"Text {i} ÄB") for i in range(700)]
    rows += [(None, None, None, None, None), (3, "", "zz", 0, ""), (3, "", "zz", 0, ""), (3, "", "zz", 1, "Long " * 20_000), (5, "s", "c", 1, "alone"), (6, "s", "b", 1, "ALONE")]
    assert found(spark, rows, levels) == expected(rows)


def test_lone_rows_and_empty_tables(spark):
    one = [(1, "s", "en", 2, "Hi")]
    assert found(spark, one) == expected(one)
    assert found(spark, one)[0][1] == found(spark, one)[0][3]
    assert found(spark, []) == []
