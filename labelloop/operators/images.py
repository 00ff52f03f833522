"""Image checks over stored payloads: signatures, pixel statistics, sizes and duplicates.

Signature and size checks are column expressions on the first bytes.  The
pixel statistics (luma percentiles, histogram entropy, Laplacian spread) and
the perceptual hash need array arithmetic per image, so they run in one
Arrow-batched ``mapInArrow`` pass with NumPy over just the image ref, the
dimensions and the decoded pixels; flags and group statistics are Spark
expressions and aggregates again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.session import table, work_dir

MAX_BYTES = 10 * 1024 * 1024
MIN_BYTES = 8
#: Leading bytes of the accepted image formats, as hex.
SIGNATURES = [
    ("FFD8FF", "jpeg"),
    ("89504E470D0A1A0A", "png"),
    ("474946383761", "gif"),   # GIF87a
    ("474946383961", "gif"),   # GIF89a
    ("424D", "bmp"),           # BM
    ("52494646", "webp"),      # RIFF
    ("49492A00", "tiff"),
    ("4D4D002A", "tiff"),
]

#: Default thresholds of the pixel checks: flagged when the score is below
#: (above for the aspect ratio) the value.
THRESHOLDS = {"dark": 0.05, "light": 0.05, "low_information": 0.15, "blurry": 0.3,
              "odd_aspect_ratio": 3.0}
BLUR_SCALE = 100.0
PROPERTY_ISSUES = ["dark", "light", "low_information", "blurry", "odd_aspect_ratio"]
ISSUES = [*PROPERTY_ISSUES, "odd_size", "exact_duplicates"]
IQR_FENCE = 3.0
HASH_SIZE = 8
HASH_RESIZE = 32


# --- signatures -----------------------------------------------------------------------------

def payload_format(content: Column) -> Column:
    """Format of a payload by its signature; null where none is known."""
    head, fmt = F.hex(F.substring(content, 1, 8)), F.lit(None).cast("string")
    for sig, name in reversed(SIGNATURES):
        fmt = F.when(head.startswith(sig), F.lit(name)).otherwise(fmt)
    return fmt


def payload_reason(content: Column) -> Column:
    """Why a payload is rejected; null where it is accepted."""
    return F.when(content.isNull(), F.lit("missing")) \
        .when(F.length(content) > F.lit(MAX_BYTES), F.lit("too_large")) \
        .when(F.length(content) < F.lit(MIN_BYTES), F.lit("too_small")) \
        .when(payload_format(content).isNull(), F.lit("unknown_format"))


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Size and signature of each payload: its format, or why it is rejected."""
    content = F.col("content")
    reason = payload_reason(content)
    return payloads.select("image_ref", F.length(content).cast("bigint").alias("size"),
                           F.when(reason.isNull(), payload_format(content)).alias("format"), reason.alias("reject_reason"))


# --- pixel statistics -------------------------------------------------------------------------

def _dct_matrix(n: int) -> np.ndarray:
    k = np.arange(n)[:, None]
    i = np.arange(n)[None, :]
    m = np.cos(np.pi * (2 * i + 1) * k / (2 * n)) * np.sqrt(2.0 / n)
    m[0] /= np.sqrt(2.0)
    return m


_DCT = _dct_matrix(HASH_RESIZE)


def luma(pixels: bytes, width: int, height: int) -> np.ndarray:
    """Luma in [0, 1] of RGB bytes, shape (height, width)."""
    rgb = np.frombuffer(pixels, dtype=np.uint8)[: width * height * 3].astype(np.float64)
    rgb = rgb.reshape(height, width, 3)
    return (0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2]) / 255.0


def perceptual_hash(lum: np.ndarray, hash_size: int = HASH_SIZE) -> str:
    """DCT hash (Zauner 2010) of a luma image: ``hash_size**2`` bits as hex (16 digits at size 8)."""
    h, w = lum.shape
    size = max(HASH_RESIZE, 4 * hash_size)
    dct = _DCT if size == HASH_RESIZE else _dct_matrix(size)
    rows = np.minimum((np.arange(size) + 0.5) * h / size, h - 1).astype(int)
    cols = np.minimum((np.arange(size) + 0.5) * w / size, w - 1).astype(int)
    small = lum[np.ix_(rows, cols)]
    coeffs = (dct @ small @ dct.T)[:hash_size, :hash_size]
    bits = (coeffs > np.median(coeffs)).flatten()
    value = 0
    for b in bits:
        value = (value << 1) | int(b)
    return f"{value:0{(hash_size * hash_size + 3) // 4}x}"


def image_scores(pixels: bytes, width: int | None, height: int | None, hash_size: int | None = HASH_SIZE) -> tuple:
    """(dark, light, low_information, blurry, aspect_ratio, phash) of one image.

    Without usable dimensions the pixels still tell the first three; the others are null.
    The hash is computed only with a ``hash_size``.
    """
    shaped = bool(width and height and width > 0 and height > 0 and len(pixels) >= width * height * 3)
    if not shaped:
        width, height = len(pixels) // 3, 1
    if not width:
        return (None,) * 6
    lum = luma(pixels, width, height)
    flat = lum.ravel()
    dark = float(np.percentile(flat, 99))
    light = float(1.0 - np.percentile(flat, 5))
    bins = np.minimum(255, np.floor(256 * flat)).astype(int)
    p = np.bincount(bins, minlength=256) / flat.size
    p = p[p > 0]
    low_info = float(-(p * np.log2(p)).sum() / 8.0)
    if width >= 3 and height >= 3:
        v = 255.0 * lum
        lap = 4 * v[1:-1, 1:-1] - v[:-2, 1:-1] - v[2:, 1:-1] - v[1:-1, :-2] - v[1:-1, 2:]
        blurry = float(min(1.0, lap.std() / BLUR_SCALE))
    else:
        blurry = None
    aspect = float(max(width / height, height / width)) if shaped else None
    return dark, light, low_info, blurry, aspect, perceptual_hash(lum, hash_size) if shaped and hash_size else None


SCORE_SCHEMA = ("image_ref string, dark_score double, light_score double, "
                "low_information_score double, blurry_score double, aspect_ratio double, phash string")
_SCORE_FIELDS = ["dark_score", "light_score", "low_information_score", "blurry_score",
                 "aspect_ratio", "phash"]


def _score_batches(hash_size: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = batch.column("image_ref").to_pylist()
            widths = batch.column("width").to_pylist()
            heights = batch.column("height").to_pylist()
            pixels = batch.column("pixels").to_pylist()
            out = {k: [] for k in _SCORE_FIELDS}
            for px, w, h in zip(pixels, widths, heights):
                values = image_scores(px, w, h, hash_size)
                for k, v in zip(_SCORE_FIELDS, values):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict({"image_ref": refs, **out})
    return run


#: Header bytes before the dimensions in the stored upload layout, by format: the
#: signature (RIFF, its size and WEBP for webp), then width and height as big-endian
#: 16-bit ints, then RGB rows.
STORED_HEADER_BYTES = {"jpeg": 4, "png": 8, "gif": 6, "bmp": 2, "webp": 12, "tiff": 4}


def stored_layout_decoder(content: bytes | None):
    """``(width, height, rgb)`` of an upload in the stored layout, or ``None``."""
    if not content or len(content) < MIN_BYTES:
        return None
    head = content[:8].hex().upper()
    fmt = next((name for sig, name in SIGNATURES if head.startswith(sig)), None)
    if fmt is None:
        return None
    start = STORED_HEADER_BYTES[fmt]
    if len(content) < start + 4:
        return None
    width = int.from_bytes(content[start:start + 2], "big")
    height = int.from_bytes(content[start + 2:start + 4], "big")
    rgb = content[start + 4:]
    if width <= 0 or height <= 0 or len(rgb) != width * height * 3:
        return None
    return width, height, rgb


def decode_payloads(payloads: DataFrame, decoder=stored_layout_decoder) -> DataFrame:
    """Decode uploaded bytes into ``width``, ``height`` and RGB ``pixels`` with a pluggable decoder.

    ``decoder`` maps content bytes to ``(width, height, rgb bytes)`` or
    ``None``; it runs inside Arrow batches over just the reference and the
    content.  Undecodable rows keep null pixels.
    """
    schema = pa.schema([("image_ref", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                        ("pixels", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = batch.column("image_ref").to_pylist()
            decoded = [decoder(c) for c in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "image_ref": refs, "width": [d[0] if d else None for d in decoded],
                "height": [d[1] if d else None for d in decoded],
                "pixels": [d[2] if d else None for d in decoded]}, schema=schema)

    return payloads.select("image_ref", "content").mapInArrow(
        run, "image_ref string, width int, height int, pixels binary")


def decodable(payloads: DataFrame) -> DataFrame:
    p = F.col("pixels")
    return payloads.filter(p.isNotNull() & F.col("width").isNotNull() & F.col("height").isNotNull()
                           & (F.col("width") > 0) & (F.col("height") > 0)
                           & (F.length(p) >= F.col("width") * F.col("height") * 3))


def pixel_scores(payloads: DataFrame, hash_size: int | None = None) -> DataFrame:
    """Per image with pixels, the five pixel scores and, with a ``hash_size``, the perceptual hash."""
    rows = payloads.filter(F.col("pixels").isNotNull()).select("image_ref", "width", "height", "pixels")
    return rows.mapInArrow(_score_batches(hash_size), SCORE_SCHEMA)


def property_flags(scores: DataFrame, thresholds: dict | None = None) -> DataFrame:
    t = {**THRESHOLDS, **(thresholds or {})}

    def below(col: str, limit: float) -> Column:
        return F.when(F.col(col).isNotNull(), F.col(col) < F.lit(limit))

    return scores.select(
        "image_ref", "dark_score", "light_score", "low_information_score", "blurry_score",
        "aspect_ratio",
        below("dark_score", t["dark"]).alias("is_dark_issue"),
        below("light_score", t["light"]).alias("is_light_issue"),
        below("low_information_score", t["low_information"]).alias("is_low_information_issue"),
        below("blurry_score", t["blurry"]).alias("is_blurry_issue"),
        F.when(F.col("aspect_ratio").isNotNull(), F.col("aspect_ratio") > F.lit(t["odd_aspect_ratio"]))
        .alias("is_odd_aspect_ratio_issue"))


def image_property_issues(payloads: DataFrame, thresholds: dict | None = None,
                          issue_types: list[str] | None = None) -> DataFrame:
    """Scores and flags of the pixel checks; ``issue_types`` limits which flags are set (others null)."""
    out = property_flags(pixel_scores(payloads), thresholds)
    if issue_types is None:
        return out
    unknown = set(issue_types) - set(PROPERTY_ISSUES)
    if unknown:
        raise ValueError(f"unknown issue types {sorted(unknown)}; expected some of {PROPERTY_ISSUES}")
    for issue in PROPERTY_ISSUES:
        if issue not in issue_types:
            out = out.withColumn(f"is_{issue}_issue", F.lit(None).cast("boolean"))
    return out


# --- sizes and duplicates -------------------------------------------------------------------------

def odd_size_issues(payloads: DataFrame, fence: float = IQR_FENCE) -> DataFrame:
    """Tukey far-out fences on ``sqrt(width * height)`` over the whole collection.

    The exact ``percentile`` aggregate keeps value counts per task and merges
    them, and image sizes take few distinct values, so the quartiles cost one
    small aggregation; the two bounds then travel as literals.
    """
    rows = payloads.filter(F.col("width").isNotNull() & F.col("height").isNotNull()) \
        .select("image_ref", F.sqrt(F.col("width") * F.col("height")).alias("size"))
    q = rows.agg(F.percentile("size", [0.25, 0.75]).alias("q")).first()["q"]
    if q is None:
        return rows.withColumn("is_odd_size_issue", F.lit(None).cast("boolean"))
    p25, p75 = q
    iqr = p75 - p25
    lo, hi = p25 - fence * iqr, p75 + fence * iqr
    return rows.withColumn("is_odd_size_issue", (F.col("size") < F.lit(lo)) | (F.col("size") > F.lit(hi)))


def exact_duplicates(payloads: DataFrame) -> DataFrame:
    """Members of groups of identical content, with the smallest ref as keeper.

    The group key is the SHA-256 digest plus the length of the bytes; group
    statistics are aggregated per key and joined back, so a huge group is
    split by the skew-aware join instead of landing in one window task.
    """
    rows = payloads.filter(F.col("content").isNotNull() & (F.length("content") > 0)).select(
        "image_ref", F.sha2("content", 256).alias("_d"), F.length("content").alias("_n"))
    groups = rows.groupBy("_d", "_n").agg(F.count(F.lit(1)).alias("group_size"),
                                          F.min("image_ref").alias("keeper")) \
        .filter(F.col("group_size") > 1)
    return rows.join(groups, ["_d", "_n"]).select(
        "image_ref", "keeper", "group_size", (F.col("image_ref") == F.col("keeper")).alias("is_keeper"))


def near_duplicates(payloads: DataFrame, hash_size: int = HASH_SIZE) -> DataFrame:
    """Images sharing a perceptual hash whose group holds more than one distinct content."""
    scores = pixel_scores(payloads, hash_size).select("image_ref", "phash").filter(F.col("phash").isNotNull())
    digests = payloads.select("image_ref", F.sha2("content", 256).alias("_d"))
    rows = scores.join(digests, "image_ref")
    groups = rows.groupBy("phash").agg(F.count(F.lit(1)).alias("group_size"),
                                       F.count_distinct("_d").alias("distinct_contents"),
                                       F.min("image_ref").alias("keeper")) \
        .filter(F.col("distinct_contents") > 1)
    return rows.join(groups, "phash").select(
        "image_ref", "phash", "group_size", "distinct_contents", "keeper",
        (F.col("image_ref") == F.col("keeper")).alias("is_keeper"))


# --- collection health ---------------------------------------------------------------------------

def health_flags(payloads: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Every image with pixels, with one boolean column per issue."""
    props = image_property_issues(payloads, thresholds)
    sizes = odd_size_issues(payloads).select("image_ref", "is_odd_size_issue")
    dups = exact_duplicates(payloads).select("image_ref", F.lit(True).alias("is_exact_duplicates_issue"))
    j = props.join(sizes, "image_ref", "left").join(dups, "image_ref", "left")
    cols = [F.coalesce(F.col(f"is_{i}_issue"), F.lit(False)).alias(i) for i in ISSUES]
    out = j.select("image_ref", *cols)
    return out.withColumn("any_issue", F.greatest(*[F.col(i) for i in ISSUES]))


def health_gate(flags: DataFrame, min_health_score: float = 0.5, by: list[str] | tuple = ()) -> DataFrame:
    """Images, non-zero issue counts, images with any issue, health and verdict.

    One row for the whole collection, or one per ``by`` group (for example a
    split or a round) in the same single aggregation.
    """
    by = list(by)
    agg = flags.groupBy(*by).agg(F.count(F.lit(1)).alias("images"),
                    F.count_if("any_issue").alias("images_with_issue"),
                    *[F.count_if(i).alias(f"_{i}") for i in ISSUES])
    entries = F.filter(F.array(*[F.struct(F.lit(i).alias("k"), F.col(f"_{i}").alias("v")) for i in ISSUES]),
                       lambda e: e["v"] > 0)
    health = F.when(F.col("images") > 0, F.lit(1.0) - F.col("images_with_issue") / F.col("images")) \
        .otherwise(F.lit(0.0))
    return agg.select(*by, "images", F.map_from_entries(entries).alias("issue_counts"),
                      "images_with_issue", health.alias("health_score"),
                      (health >= F.lit(min_health_score)).alias("passed"))


def flagged_samples(flags: DataFrame, issue_type: str = "dark") -> DataFrame:
    if issue_type not in ISSUES:
        raise ValueError(f"unknown issue type {issue_type!r}; expected one of {ISSUES}")
    return flags.filter(F.col(issue_type)).select("image_ref")


def drop_flagged(samples: DataFrame, flags: DataFrame, ref: str = "image_ref",
                 report_path: str | None = None, keepers: DataFrame | None = None) -> DataFrame:
    """Samples without any flagged image; by default all members of a duplicate group go.

    ``keepers`` (the ``image_ref`` of each duplicate group's keeper, from
    :func:`exact_duplicates`) keeps those images when being a duplicate is
    their only issue.  With ``report_path`` the counts before, removed and
    after are written there.
    """
    flagged = flags.filter("any_issue")
    if keepers is not None:
        other = F.greatest(*[F.col(i) for i in ISSUES if i != "exact_duplicates"])
        spared = flagged.filter(~other).join(keepers.select("image_ref"), "image_ref", "left_semi")
        flagged = flagged.join(spared.select("image_ref"), "image_ref", "left_anti")
    bad = flagged.select(F.col("image_ref").alias(ref))
    kept = samples.join(bad, ref, "left_anti").select(*samples.columns)
    if report_path:
        before, after = samples.count(), kept.count()
        samples.sparkSession.createDataFrame(
            [(before, before - after, after)], "before bigint, removed bigint, after bigint") \
            .write.mode("overwrite").parquet(report_path)
    return kept


# --- jobs --------------------------------------------------------------------------------------------

def payload_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return payload_validation(table(spark, root, "payloads"))


def image_property_issues_job(spark: SparkSession, root: str) -> DataFrame:
    return image_property_issues(table(spark, root, "payloads"))


def odd_size_issues_job(spark: SparkSession, root: str) -> DataFrame:
    return odd_size_issues(table(spark, root, "payloads"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(table(spark, root, "payloads"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(table(spark, root, "payloads"))


def health_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return health_gate(health_flags(table(spark, root, "payloads")))


def flagged_samples_job(spark: SparkSession, root: str, issue_type: str = "dark") -> DataFrame:
    return flagged_samples(health_flags(table(spark, root, "payloads")), issue_type)


def drop_flagged_job(spark: SparkSession, root: str, round_num: int = 5) -> DataFrame:
    samples = table(spark, root, "samples").filter(F.col("round_num") == F.lit(round_num)) \
        .select("sample_id", "image_ref", "label")
    flags = health_flags(table(spark, root, "payloads"))
    return drop_flagged(samples, flags, report_path=work_dir(spark, "image-removals"))
