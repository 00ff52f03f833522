"""Benchmark passages in documents, found with SimHash fingerprints of item-sized windows.

A leaked item appears in a document as a window of the item's own length, or as the whole
text where that is shorter than the item.  Windows are fingerprinted from their five-word
shingles, fingerprints within the Hamming radius are found through blocks, and the exact
similarity of the weighted shingles decides.

Fingerprinting every window of every document for every item length would repeat almost
all of the work for nothing: a window can only be similar if it shares a shingle with the
item.  So the documents are first sampled at steps short enough that a similar window is
always hit, and only windows around a hit are fingerprinted.  Where a leak is trimmed at the
edge of a text, its window would stick out and is moved into the text.

Blocks: 64 bits are cut into six, and the items are indexed under every block value that
differs in at most two bits.  Fingerprints that differ in at most 17 bits differ in at most
two within some block, so none within the radius is missed.

Everything runs as built-in Spark expressions.

Defined results: null and empty texts hold no items; an item of fewer than five words is
too short to recognize and never found; repeated documents are reported once for each id;
documents without id are reported with a null id; empty tables give no rows; other columns
are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.store import materialize
from labelloop.session import table

SHINGLE = 5
SIMILARITY = 0.8
#: (offset, bits) of each block, and the bits that may differ in one.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
BLOCK_BITS = 2
RADIUS = len(BLOCKS) * (BLOCK_BITS + 1) - 1
#: An index of item shingles with more rows than this is not broadcast (16 bytes a row).
BROADCAST_ROWS = 4_000_000


def words_of(text: Column) -> Column:
    """Lower-case words; punctuation and white space only separate them."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _shingle(words: str, at: str) -> str:
    return "xxhash64(" + ", ".join(f"{words}[{at} + {i}]" for i in range(SHINGLE)) + ")"


def fingerprint(shingles: str) -> Column:
    """64 bits: each is set where most shingles, counted as often as they occur, have it set."""
    vote = f"aggregate({shingles}, 0L, (n, h) -> n + 2 * (shiftrightunsigned(h, b) & 1L) - 1)"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (v, b) -> v | IF({vote} > 0, shiftleft(1L, b), 0L))")


def numbered(shingles: str) -> Column:
    """The shingles as a set in which repeats differ, so that set sizes are sums of weights."""
    return F.expr(f"transform({shingles}, (h, i) -> xxhash64(h, size(filter(slice({shingles}, 1, i), y -> y = h))))")


def described(windows: DataFrame) -> DataFrame:
    """Add fingerprint and weighted shingles to rows with ``words`` (at least five)."""
    rows = windows.withColumn("_s", F.expr(f"transform(array(words), w -> transform(sequence(0, size(w) - {SHINGLE}), i -> {_shingle('w', 'i')}))[0]"))
    return rows.withColumns({"print": fingerprint("_s"), "shingles": numbered("_s")}).drop("_s", "words")


def safe_step(lengths: list[int]) -> int:
    """The longest step between sampled shingles that still hits every similar window.

    Two windows of s shingles each at this similarity share at least c of them, and the
    s - c others leave a run of at least c / (s - c + 1) shared ones in a row.  That is at
    most eight, and a shorter text differs in under a ninth of its shingles, so it is hit too.
    """
    def run(s: int) -> int:
        common = -int(-2 * SIMILARITY * s / (1 + SIMILARITY) // 1)
        return -(-common // (s - common + 1))
    return max(1, min((run(n - SHINGLE + 1) for n in lengths), default=1))


def _block(value: Column, block: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, block[0]).bitwiseAND(F.lit((1 << block[1]) - 1).cast("long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: the best matching window.

    Columns: the keys of both, similarity, distance (differing bits), first_word and n_words.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("words")) \
        .withColumn("n_words", F.size("words")).filter(F.col("n_words") >= SHINGLE)
    items = materialize(items, "leak-items")
    lengths = [r["n_words"] for r in items.select("n_words").distinct().collect()]  # the different item lengths
    step = safe_step(lengths)
    places = materialize(items.select("n_words", F.posexplode(F.expr(
        f"transform(sequence(0, n_words - {SHINGLE}), i -> {_shingle('words', 'i')})")).alias("place", "hash")).distinct(), "leak-places")
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places

    # a text's hash tells documents with the same key, or with none, apart
    body = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("mark"), words_of(F.col(text)).alias("words"))
    # the number of words is part of what is exploded, so no row carries all words of its text
    sampled = body.filter(F.size("words") >= SHINGLE).select("doc", "mark", F.posexplode(F.expr(
        f"transform(array(words), w -> transform(sequence(0, size(w) - {SHINGLE}, {step}), i -> struct(size(w) AS total, {_shingle('w', 'i')} AS hash)))[0]")).alias("nth", "s")) \
        .select("doc", "mark", "nth", "s.*")
    first = F.greatest(F.lit(0), F.least(F.col("nth") * step - F.col("place"), F.col("total") - F.col("n_words")))
    # a text with too few shingles for the similarity cannot hold the item
    hits = sampled.join(places, "hash").filter((F.col("total") - SHINGLE + 1) / (F.col("n_words") - SHINGLE + 1) >= SIMILARITY) \
        .groupBy("doc", "mark").agg(F.collect_set(F.struct(first.alias("first"), "n_words")).alias("windows"))
    hits = materialize(hits, "leak-hits")
    near = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("sign"), F.col(text).alias("body")) \
        .join(hits, F.col("id").eqNullSafe(F.col("doc")) & (F.col("sign") == F.col("mark"))) \
        .select("doc", "windows", words_of(F.col("body")).alias("all"))
    cut = F.expr("transform(windows, w -> struct(w.first AS first, w.n_words AS item_words, slice(all, w.first + 1, w.n_words) AS words))")
    windows = near.select("doc", F.explode(cut).alias("w")).select("doc", "w.*")
    windows = windows.withColumn("n_words", F.size("words")).filter(F.col("n_words") >= SHINGLE)
    windows = materialize(described(windows), "leak-windows")

    prints = described(items)
    flips = [[0] + [sum(1 << b for b in bits) for n in range(1, BLOCK_BITS + 1) for bits in combinations(range(width), n)] for _, width in BLOCKS]
    values = [F.array(*[_block(F.col("print"), block).bitwiseXOR(F.lit(f).cast("long")) for f in masks]) for block, masks in zip(BLOCKS, flips)]
    indexed = prints.select("item", F.col("n_words").alias("item_words"), F.col("print").alias("item_print"), F.posexplode(F.array(*values)).alias("block", "values")) \
        .select("item", "item_words", "item_print", "block", F.explode("values").alias("value"))
    probes = windows.select("doc", "first", "n_words", "item_words", "print", "shingles", F.posexplode(F.array(*[_block(F.col("print"), b) for b in BLOCKS])).alias("block", "value"))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    # a pair that agrees in several blocks is kept for the first of them
    earlier = F.lit(False)
    for b, block in enumerate(BLOCKS[:-1]):
        earlier = earlier | ((F.col("block") > b) & (F.bit_count(_block(differing, block)) <= BLOCK_BITS))
    pairs = probes.join(indexed, ["item_words", "block", "value"]).withColumn("distance", F.bit_count(differing)) \
        .filter((F.col("distance") <= RADIUS) & ~earlier)
    checked = pairs.join(prints.select("item", F.col("shingles").alias("item_shingles")), "item")
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    similarity = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    best = checked.withColumn("similarity", similarity).filter(F.col("similarity") >= SIMILARITY).groupBy("doc", "item").agg(
        F.max(F.struct("similarity", (-F.col("distance")).alias("near"), (-F.col("first")).alias("early"), "n_words")).alias("b"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), "b.similarity", (-F.col("b.near")).alias("distance"),
                       (-F.col("b.early")).alias("first_word"), "b.n_words")


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; others with the same key, or with none, stay."""
    marked = docs.select(F.struct(F.col(key).alias("_leaked"), F.xxhash64(text).alias("_mark")).alias("_row"), text)
    leaked = materialize(find_leaks(marked, benchmark, "_row", text).select("_row.*").distinct(), "leaked")
    return docs.join(leaked, F.col(key).eqNullSafe(F.col("_leaked")) & (F.xxhash64(text) == F.col("_mark")), "left_anti")


def find_leaks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
