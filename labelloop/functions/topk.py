"""Top-k of distinct keys, limited before the shuffle.

Rows that share a key are identical copies, so ``dense_rank`` over
``(score desc, key)`` gives every copy of a key the same rank and counts
each key once.  Keys are first dealt into hash buckets and limited to ``k``
within each, so however large ``k`` is, the last ranking sees at most ``k``
keys of each bucket and never a whole group.  For small ``k`` Spark limits the
rows of every map task before either exchange as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import hash_bucket

#: Hash buckets that keys are dealt into before the last ranking.
BUCKETS = 256


def top_k_distinct(df: DataFrame, key: str, score: str, k: int,
                   by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Rows of the top ``k`` distinct ``key`` per ``by`` group, by ``score`` desc then ``key``.

    Rows that share ``key`` must be identical.  ``score`` must not be null.
    Adds ``rank`` from 1; each key appears once.
    """
    by = list(by)
    if k <= 0:
        return df.limit(0).withColumn(rank, F.lit(None).cast("int"))
    limited = df.withColumn("_bucket", hash_bucket(key, buckets=BUCKETS))
    for groups in ([*by, "_bucket"], by):
        w = Window.partitionBy(*groups).orderBy(F.desc(score), F.asc(key))
        limited = limited.withColumn(rank, F.dense_rank().over(w).cast("int")).filter(F.col(rank) <= k) \
            .dropDuplicates([*by, key])
    return limited.drop("_bucket")
