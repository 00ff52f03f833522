"""Quality rules for documents, with verdicts that look at the whole host.

A document that is too short or mostly repeats itself is rejected outright.
Softer rules (symbols, repeated lines, odd word lengths, some repetition) hit
good documents too, so they count only where a host breaks them habitually:
failures are summed per host, each host's failure rate is shrunk towards the
mean rate of the other hosts with a beta prior fitted to all hosts, and a rule is
enforced on the hosts whose shrunken rate stands out from that mean.  Every host
counts once in it, so a host's size moves neither its own bar nor that of others.  A document that breaks no rule is always kept.

Everything runs as built-in Spark expressions.

Defined results: a null text has no words and fails; documents without a host
form one host of their own; a host without others does not stand out; repeated rows are judged one by one; a column of the
input that has the name of a result column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.store import materialize
from labelloop.session import table

#: Soft rules: a document breaks the rule where the condition holds.
RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_words": "10 * n_repeat_words > n_words",
}
#: A rule is enforced on a host that breaks it in this share of its documents, and this many times as often
#: as the others do, or keeps it that many times less often than they do.
HOST_RATE, HOST_LIFT = 0.3, 2.0

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def repeated_word_count(words: str) -> Column:
    """How many words lie in a five-word window that the text holds twice or more."""
    hashes = f"transform({words}, w -> xxhash64(w))"
    windows = _bind(hashes, "h", "transform(sequence(0, size(h) - 5), i -> xxhash64(h[i], h[i+1], h[i+2], h[i+3], h[i+4]))")
    # equal windows are neighbours once sorted; their places, in order, tell how many words they cover
    ordered = "sort_array(transform(g, (x, i) -> struct(x AS x, i AS i)))"
    repeated = _bind(ordered, "s", "sort_array(transform(filter(sequence(0, size(s) - 1), k -> get(s, k - 1).x <=> s[k].x OR get(s, k + 1).x <=> s[k].x), k -> s[k].i))")
    covered = _bind(repeated, "p", "aggregate(sequence(0, size(p) - 1), 0L, (n, k) -> n + coalesce(least(5, get(p, k + 1) - p[k]), 5))")
    counted = _bind(windows, "g", f"IF(size(array_distinct(g)) = size(g), 0L, {covered})")
    return F.expr(f"IF(size({words}) < 6, 0L, {counted})")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts of every whole text."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumns({
        "_words": F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""), "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_word_count("_words"),
    }).drop("_words", "_lines")


def host_verdicts(judged: DataFrame, host: str) -> DataFrame:
    """Per host, the list of soft rules enforced on it.

    The prior of each rule is a beta distribution with the mean and the variance
    that the hosts' failure rates show, beyond what chance alone would give.
    """
    hosts = judged.groupBy(host).agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.array_contains("broken", rule).cast("long")).alias(rule) for rule in RULES])
    hosts = materialize(hosts, "quality-hosts")
    share = {rule: F.col(rule) / F.col("n") for rule in RULES}
    means = hosts.agg(F.count(F.lit(1)).alias("hosts"), *[F.coalesce(F.avg(share[r]), F.lit(0.0)).alias(r) for r in RULES]).first()
    spread = hosts.agg(F.avg(1 / F.col("n")).alias("chance"), *[F.avg((share[r] - means[r]) ** 2).alias(r) for r in RULES]).first()
    enforced = []
    for rule in RULES:
        mean = means[rule]
        chance = mean * (1 - mean)
        beyond = max((spread[rule] or 0.0) - chance * (spread["chance"] or 0.0), chance / 10_000, 1e-9)
        strength = max(chance / beyond - 1, 1.0)
        others = (mean * means["hosts"] - share[rule]) / (means["hosts"] - 1) if means["hosts"] > 1 else share[rule]
        rate = (F.col(rule) + others * strength) / (F.col("n") + strength)
        bar = F.greatest(F.lit(HOST_RATE), F.least(HOST_LIFT * others, 1 - (1 - others) / HOST_LIFT))
        enforced.append(F.when(rate > bar, F.lit(rule)))
    return hosts.select(host, F.array_compact(F.array(*enforced)).alias("enforced"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Judge every document; returns the columns ``keep`` (default: all) and

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too
    short, or over a fifth repeated), host_rules (rules broken that are enforced on
    the host) and kept.
    """
    results = [*STATISTICS, "base_failed", "host_rules", "kept"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results]
    plain = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.col(text).alias("body"))
    broken = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(rule)) for rule, test in RULES.items()]))
    # a generated row is worked out once, however many later filters and columns read it
    judged = with_statistics(plain, "body").select("row", "host", F.inline(F.array(F.struct(
        *STATISTICS, broken.alias("broken"), F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias("base_failed")))))
    # the hosts' sums are taken in a scan of their own: computing statistics twice beats storing every text again
    return judged.join(host_verdicts(judged, "host"), "host", "left").select(
        "row.*", *STATISTICS, "base_failed", F.array_intersect("broken", "enforced").alias("host_rules")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("host_rules") == 0))


def judge_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(table(spark, sf_dir, "documents"), keep=["doc_id"])
