"""Scoring, uncertainty and routing as column expressions.

All of these are built-in higher-order functions, so they stay inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTO_ACCUMULATE = "auto_accumulate"
HUMAN_REVIEW = "human_review"
DISCARD = "discard"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(logits) -> Column:
    """Numerically stable softmax of an ``array<double>`` column.

    The maximum and the normalizer are bound once in the finish lambdas, so
    the expression is O(K) per row (an inner aggregate inside ``transform``
    would be re-evaluated per element).
    """
    x = _col(logits)
    return F.aggregate(
        x,
        F.lit(None).cast("double"),
        lambda acc, v: F.when(acc.isNull() | (v > acc), v).otherwise(acc),
        lambda m: F.aggregate(
            F.transform(x, lambda v: F.exp(v - m)),
            F.lit(0.0).cast("double"),
            lambda acc, e: acc + e,
            lambda z: F.transform(x, lambda v: F.exp(v - m) / z),
        ),
    )


def argmax(probabilities) -> Column:
    """0-based index of the largest entry, the lowest index on ties; null when empty."""
    p = _col(probabilities)
    return F.when(F.size(p) > 0, (F.array_position(p, F.array_max(p)) - 1).cast("int"))


def entropy_uncertainty(probabilities) -> Column:
    """``-sum(p ln p) / ln K`` over entries ``p > 0``; 0 when ``K <= 1``.

    The vector is not renormalized, so inputs that do not sum to one keep their
    raw value.
    """
    p = _col(probabilities)
    k = F.size(p)
    total = F.aggregate(
        F.filter(p, lambda v: v > 0),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v * F.log(v),
    )
    return F.when(p.isNull(), F.lit(None).cast("double")) \
        .when(k <= 1, F.lit(0.0)) \
        .otherwise(-total / F.log(k.cast("double")))


def margin_uncertainty(probabilities) -> Column:
    """``1 - (top1 - top2)``; 0 when the vector has fewer than two entries."""
    p = _col(probabilities)
    ordered = F.sort_array(p, asc=False)
    return F.when(p.isNull(), F.lit(None).cast("double")) \
        .when(F.size(p) < 2, F.lit(0.0)) \
        .otherwise(1.0 - (F.get(ordered, 0) - F.get(ordered, 1)))


def route(confidence, uncertainty, auto_threshold: float = 0.95,
          uncertainty_threshold: float = 0.5) -> Column:
    """Three-way routing: confident rows are accumulated, uncertain ones reviewed.

    ``confidence >= auto_threshold`` wins even when the row is uncertain; a null
    (or NaN) confidence or uncertainty gives a null route.
    """
    c, u = _col(confidence), _col(uncertainty)
    unknown = c.isNull() | u.isNull() | F.isnan(c) | F.isnan(u)
    return F.when(unknown, F.lit(None).cast("string")) \
        .when(c >= F.lit(float(auto_threshold)), F.lit(AUTO_ACCUMULATE)) \
        .when(u >= F.lit(float(uncertainty_threshold)), F.lit(HUMAN_REVIEW)) \
        .otherwise(F.lit(DISCARD))


def label_text(class_name, predicted_class, fallback: str | None = None) -> Column:
    """Training label text: a non-empty class name, else the class index as text."""
    name = _col(class_name)
    parts = [F.nullif(name, F.lit("")), _col(predicted_class).cast("string")]
    if fallback is not None:
        parts.append(F.lit(fallback))
    return F.coalesce(*parts)


def nonempty(c) -> Column:
    """True when a string column is neither null nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))
