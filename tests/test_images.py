"""Payload signatures and pixel statistics against per-pixel Python loops."""

import math
import struct
import tracemalloc

import numpy as np
import pytest

from labelloop.operators import images


def _payload(spark, rows):
    return spark.createDataFrame(rows, "image_ref string, content binary, width int, height int, pixels binary, "
                                       "uploaded_at timestamp")


@pytest.mark.parametrize("content, fmt, reason", [
    (None, None, "missing"), (b"", None, "too_small"), (b"\xff\xd8\xff", None, "too_small"),
    (b"\xff\xd8\xff\xe0" + bytes(100), "jpeg", None), (b"\x89PNG\r\n\x1a\n" + bytes(4), "png", None),
    (b"GIF89a" + bytes(4), "gif", None), (b"GIF88a" + bytes(4), None, "unknown_format"),
    (b"BM" + bytes(8), "bmp", None), (b"RIFF" + bytes(8), "webp", None), (b"MM\x00*" + bytes(8), "tiff", None),
    (b"<html>error</html>", None, "unknown_format")])
def test_payload_validation(spark, content, fmt, reason):
    out = images.payload_validation(_payload(spark, [("r", content, None, None, None, None)])).first()
    assert (out["format"], out["reject_reason"]) == (fmt, reason)


def _loop_scores(px, w, h):
    lum = [(0.299 * px[3 * i] + 0.587 * px[3 * i + 1] + 0.114 * px[3 * i + 2]) / 255 for i in range(w * h)]

    def pct(values, q):
        s = sorted(values)
        pos = q * (len(s) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    counts = {}
    for v in lum:
        b = min(255, math.floor(256 * v))
        counts[b] = counts.get(b, 0) + 1
    ent = -sum(c / len(lum) * math.log2(c / len(lum)) for c in counts.values()) / 8
    if w < 3 or h < 3:
        return pct(lum, 0.99), 1 - pct(lum, 0.05), ent, None, max(w / h, h / w)
    v = [255 * x for x in lum]
    lap = [4 * v[y * w + x] - v[(y - 1) * w + x] - v[(y + 1) * w + x] - v[y * w + x - 1] - v[y * w + x + 1]
           for y in range(1, h - 1) for x in range(1, w - 1)]
    mean = sum(lap) / len(lap)
    blur = min(1, math.sqrt(sum((a - mean) ** 2 for a in lap) / len(lap)) / 100)
    return pct(lum, 0.99), 1 - pct(lum, 0.05), ent, blur, max(w / h, h / w)


def test_pixel_scores_match_loops(spark):
    rng = np.random.default_rng(0)
    imgs = [("noise", 6, 5, rng.integers(0, 256, 90, dtype=np.uint8).tobytes()),
            ("dark", 4, 4, bytes(48)), ("flat", 2, 9, bytes([200]) * 54)]
    rows = [(r, b"\xff\xd8\xff" + bytes(8), w, h, px, None) for r, w, h, px in imgs]
    out = {r["image_ref"]: r for r in images.image_property_issues(_payload(spark, rows)).collect()}
    for ref, w, h, px in imgs:
        want = _loop_scores(px, w, h)
        got = out[ref]
        for name, value in zip(["dark_score", "light_score", "low_information_score", "blurry_score", "aspect_ratio"], want):
            if value is None:
                assert got[name] is None
            else:
                assert got[name] == pytest.approx(value, abs=1e-9), (ref, name)
    assert out["dark"]["is_dark_issue"] and out["flat"]["is_low_information_issue"] and out["flat"]["is_odd_aspect_ratio_issue"]


def test_duplicates_and_keeper(spark):
    rows = [("b", b"same", 1, 1, bytes(3), None), ("a", b"same", 1, 1, bytes(3), None),
            ("c", b"other", 1, 1, bytes(3), None), ("d", None, None, None, None, None)]
    out = {r["image_ref"]: r for r in images.exact_duplicates(_payload(spark, rows)).collect()}
    assert set(out) == {"a", "b"} and out["b"]["keeper"] == "a" and out["a"]["is_keeper"]


def test_drop_flagged_can_keep_duplicate_keepers(spark):
    flags = spark.createDataFrame(
        [("a", False, False, False, False, False, False, True, True),
         ("b", False, False, False, False, False, False, True, True),
         ("c", True, False, False, False, False, False, True, True)],
        "image_ref string, dark boolean, light boolean, low_information boolean, blurry boolean, "
        "odd_aspect_ratio boolean, odd_size boolean, exact_duplicates boolean, any_issue boolean")
    samples = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "sample_id bigint, image_ref string")
    keepers = spark.createDataFrame([("a",), ("c",)], "image_ref string")
    assert {r["sample_id"] for r in images.drop_flagged(samples, flags).collect()} == {4}
    kept = {r["sample_id"] for r in images.drop_flagged(samples, flags, keepers=keepers).collect()}
    assert kept == {1, 4}


def test_health_gate_per_group(spark):
    names = "image_ref string, split string, dark boolean, light boolean, low_information boolean, blurry boolean, " \
            "odd_aspect_ratio boolean, odd_size boolean, exact_duplicates boolean, any_issue boolean"
    rows = [("a", "train", True, False, False, False, False, False, False, True),
            ("b", "train", False, False, False, False, False, False, False, False),
            ("c", "val", False, False, False, True, False, False, True, True)]
    out = {r["split"]: r for r in images.health_gate(spark.createDataFrame(rows, names), by=["split"]).collect()}
    assert out["train"]["health_score"] == 0.5 and out["train"]["passed"]
    assert out["train"]["issue_counts"] == {"dark": 1}
    assert out["val"]["health_score"] == 0.0 and not out["val"]["passed"]
    assert out["val"]["issue_counts"] == {"blurry": 1, "exact_duplicates": 1}
    whole = images.health_gate(spark.createDataFrame(rows, names)).first()
    assert whole["images"] == 3 and whole["images_with_issue"] == 2


def test_decoder_round_trip_on_stored_uploads(spark):
    from pyspark.sql import functions as F

    from labelloop.session import table
    from tables import sf
    stored = table(spark, sf("0.01"), "payloads")
    decoded = images.decode_payloads(stored)
    j = stored.select("image_ref", F.col("width").alias("w"), F.col("height").alias("h"), F.col("pixels").alias("p")) \
        .join(decoded, "image_ref")
    assert j.count() == stored.count()
    assert j.filter(F.col("p").isNotNull() & ((F.col("p") != F.col("pixels")) | (F.col("w") != F.col("width"))
                                              | (F.col("h") != F.col("height")))).count() == 0
    assert j.filter(F.col("p").isNull() & F.col("pixels").isNotNull()).count() == 0
    assert j.filter(F.col("p").isNotNull() & F.col("pixels").isNull()).count() == 0


def test_issue_types_limit_the_flags(spark):
    rows = [("dark", b"\xff\xd8\xff" + bytes(8), 4, 4, bytes(48), None)]
    out = images.image_property_issues(_payload(spark, rows), issue_types=["dark"]).first()
    assert out["is_dark_issue"] and out["is_low_information_issue"] is None
    with pytest.raises(ValueError):
        images.image_property_issues(_payload(spark, rows), issue_types=["sharp"])


def test_hash_size_sets_the_hash_width():
    lum = np.random.default_rng(3).random((8, 8))
    assert len(images.perceptual_hash(lum)) == 16
    assert len(images.perceptual_hash(lum, 16)) == 64
    assert images.perceptual_hash(lum) == images.perceptual_hash(lum.copy())


def test_images_without_dimensions_keep_their_row(spark):
    rows = [("a", None, None, bytes(48)), ("b", 4, 4, bytes(48)), ("c", 4, 4, b""), ("d", 4, 4, None)]
    df = spark.createDataFrame(rows, "image_ref string, width int, height int, pixels binary")
    got = {r["image_ref"]: (r["is_dark_issue"], r["is_blurry_issue"], r["aspect_ratio"]) for r in images.image_property_issues(df).collect()}
    assert got == {"a": (True, None, None), "b": (True, True, 1.0), "c": (None, None, None)}
