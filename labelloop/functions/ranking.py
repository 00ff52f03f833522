"""Exact ranks and running sums that stay spread out when one group is huge.

A window partitioned only by a grouping key puts a whole group in one task;
with ten classes that is ten tasks, and a dominant class makes one of them
hold a third of the data.  These helpers first split every group into
buckets of a coarse ordering key, count each bucket (a map-side partial
aggregate), turn the counts into per-bucket offsets on the small count
table, and then rank or sum inside (group, bucket) only.  The result equals
the plain window, but no task ever holds more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(*cols, buckets: int = 64) -> Column:
    """A bucket in ``[0, buckets)`` from a 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def bucketed_row_number(df: DataFrame, keys: Sequence[str], bucket: Column | str,
                        order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = ``row_number()`` over ``keys`` in ``order``.

    ``bucket`` must be a coarsening of ``order``: a row in a lower bucket always
    sorts before a row in a higher one.  Rows are ranked inside (keys, bucket)
    and shifted by the number of rows in the group's earlier buckets.
    """
    keys = list(keys)
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    staged = df.withColumn("_bucket", b)
    counts = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))) \
        .drop("_n")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return staged.join(offsets, [*keys, "_bucket"]) \
        .withColumn(name, (F.row_number().over(inner) + F.col("_offset")).cast("int")) \
        .drop("_bucket", "_offset")


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], bucket: Column | str,
                         order: Sequence[Column], values: Sequence[str],
                         suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``values`` over ``keys`` in ``order``.

    Same bucket-and-offset scheme as :func:`bucketed_row_number`; ``order`` must
    be unique within a group for the sums to be deterministic.
    """
    keys = list(keys)
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    staged = df.withColumn("_bucket", b)
    totals = staged.groupBy(*keys, "_bucket").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in values])
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}") for v in values])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = staged.join(offsets, [*keys, "_bucket"])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.sum(v).over(inner) + F.col(f"_o_{v}"))
    return out.drop("_bucket", *[f"_o_{v}" for v in values])
