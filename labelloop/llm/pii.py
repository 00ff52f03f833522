"""Personal data in text: strict formats, and candidates that boosted trees accept.

E-mail and IP addresses, payment cards and international phone numbers have
strict formats and are always reported.  Much personal data has none: local phone
numbers, identity and account numbers look like order numbers and dates.  Wide
patterns propose such spans, boosted trees weigh their format and the words
around them, and a threshold calibrated per kind decides which are redacted.

The scan is built from Spark expressions only, and reads each text once per format.

Defined results: a null text is an empty one; documents are scanned one by one, so
repeated rows repeat their result; a column of the input that has the name of a
result column is replaced; an empty table gives no rows.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm.boosting import BoostedTrees, fit_boosted_trees
from labelloop.session import table

SPAN = "struct<kind:string,start:int,end:int,hit:string>"
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Precision that the threshold of each proposed kind reaches on held-out examples.
PRECISION = 0.98

#: Patterns of the proposed kinds; they overlap each other and the strict formats.  Two patterns of a kind never start
#: at the same place: local phone numbers begin with a trunk zero, or have 7 to 11 digits in groups after any other digit.
PROPOSALS = {
    "local_phone": [r"(?<![0-9A-Za-z+.,/-])\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,5}){2,4}(?![0-9A-Za-z])",
                    r"(?<![0-9A-Za-z+.,/-])(?<!\b0[0-9]{1,4}\)? )(?!\(?0)(?:1[ .-])?\(?[0-9]{2}(?:\)?[ ./-]{0,2}[0-9]){5,9}(?<=[0-9]{2})(?![0-9A-Za-z]|[./-][0-9])"],
    "id_number": [r"(?<![0-9A-Za-z.,/-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9A-Za-z])"],
    "account": [r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"],
}
#: Words (in English, German, French and Spanish) that speak for a kind, or for none.
CONTEXT = {
    "local_phone": ["phone", "tel", "call", "fax", "mobil", "cell", "anruf", "appel", "llam", "rufnummer"],
    "id_number": ["ssn", "social", "identity", "passport", "ausweis", "identit", "identidad", "dni"],
    "account": ["iban", "account", "bank", "konto", "compte", "cuenta", "transfer"],
    "none": ["order", "invoice", "version", "isbn", "page", "figure", "total", "serial", "part", "rechnung", "commande", "pedido"],
}


def _located(text: Column, pattern: str, kind: str) -> Column:
    """All matches as spans in code points; the gaps between matches give their places."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["hit"].alias("hit")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], span)).alias("found"))
    return F.aggregate(parts, start, step, lambda done: done["found"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Every second digit from the right counts double, less nine beyond nine; the sum ends in zero."""
    digits = F.reverse(F.split(_digits(hit), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, F.lit(9)).otherwise(F.lit(0))))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of the strict formats, leftmost first and never overlapping within a kind.

    Separators that cannot belong to a match are blanked first, place by place.
    The patterns then need no nested repetition, so that neither a very long run of
    letters nor one of digits costs more than its length.
    """
    plain = F.translate(text, "\x01", "\x02")
    # a dot belongs to a domain only between two of its characters
    dotted = F.regexp_replace(plain, r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\.", "\x01")
    local = r"[A-Za-z0-9._%+\x01-]"
    email = rf"(?:\G|(?<!{local})){local}++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
    # a space or hyphen belongs to a card number only between two digits
    joined = F.regexp_replace(plain, r"(?<![0-9])[ -]|[ -](?![0-9])", "\x01")
    ip = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"

    def byte(part: Column) -> Column:
        short = F.ltrim(part, F.lit("0"))
        return (F.length(short) <= 3) & (F.coalesce(short.try_cast("int"), F.lit(0)) <= 255)

    none = F.array().cast(f"array<{SPAN}>")
    found = {
        "email": (text.contains("@"), _located(dotted, email, "email"), None),
        "ip": (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _located(text, ip, "ip"),
               lambda s: F.forall(F.split(s["hit"], r"\."), byte)),
        "card": (text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), _located(joined, "[0-9][0-9 -]++", "card"),
                 lambda s: F.length(_digits(s["hit"])).between(13, 19) & _luhn(s["hit"])),
        "phone": (text.rlike(r"\+[0-9]"), _located(text, r"\+[0-9][ ().0-9-]+[0-9]", "phone"),
                  lambda s: F.length(_digits(s["hit"])).between(9, 15)),
    }
    return {kind: F.when(some, F.filter(spans, valid) if valid else spans).otherwise(none)
            for kind, (some, spans, valid) in found.items()}


def proposed_spans(text: Column) -> Column:
    """Candidates of all proposed kinds, each with the features (x) of its format and context."""
    spans = F.concat(*[_located(text, pattern, kind) for kind, patterns in PROPOSALS.items() for pattern in patterns])

    def described(s: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(s["start"] - 31, F.lit(1)), F.least(s["start"], F.lit(32))))
        hit, digits = s["hit"], _digits(s["hit"])
        flags = [before.rlike("|".join(words)) for words in CONTEXT.values()]
        flags += [s["kind"] == kind for kind in PROPOSALS]
        flags += [hit.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), hit.rlike(r"^(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}[./-][0-9]{2}[./-][0-9]{2})\b"), hit.startswith("(")]
        numbers = [F.length(hit), F.length(digits), F.size(F.array_distinct(F.split(digits, ""))),
                   F.length(F.regexp_replace(hit, r"[^ ./-]", ""))]
        x = F.array(*[c.cast("double") for c in [*flags, *numbers]])
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), hit.alias("hit"), x.alias("x"))
    return F.when(text.rlike("[0-9]{2}"), F.transform(spans, described))


def labelled_examples(seed: int, count: int = 3000) -> list[tuple[str, str, int]]:
    """Made-up sentences around one number each, with its kind and whether it is personal."""
    rng = random.Random(seed)

    def fill(shape: str) -> str:
        return "".join(str(rng.randint(0, 9)) if c == "#" else rng.choice("ABCDEFGHKLMNPRST") if c == "@" else c for c in shape)
    shapes = {
        "local_phone": ["0## ### ####", "(0##) ###-####", "0###/######", "0#-##-##-##-##", "0#### ######",
                        "(###) ###-####", "###-###-####", "### ## ## ##", "### ### ###", "###-####"],
        "id_number": ["###-##-####", "### ## ####", "#########"],
        "account": ["@@## #### #### #### #### ##", "@@##################", "@@## @@@@ #### #### ####"],
    }
    # the same shapes without their context are part numbers, codes and the like
    dates = ["20##-0#-1#", "1#.0#.20##", "0#/2#/19##"]
    vague = ["we met near", "it was", "and then", "la", "der", "see", ""]
    rows = []
    for _ in range(count):
        kind = rng.choice(list(shapes))
        personal = rng.random() < 0.5
        word = rng.choice(CONTEXT[kind]) if personal else rng.choice(CONTEXT["none"] if rng.random() < 0.6 else vague)
        lead = rng.choice(["my ", "her ", "please use ", "", "la ", "die "])
        if word in CONTEXT["none"] and rng.random() < 0.3:  # what speaks for the kind belongs to an earlier number
            lead = f"{rng.choice(CONTEXT[kind])} {fill('#####')}, {lead}"
        shape = rng.choice(shapes[kind])
        if rng.random() < 0.1:  # a date is not personal, whatever stands before it
            shape, personal = rng.choice(dates), False
        rows.append((f"{lead}{word}{rng.choice([': ', ' ', ' no. ', ' is '])}{fill(shape)} {rng.choice(['thanks', '.', 'and more', ''])}", kind, int(personal)))
    return rows


def fit_selector(spark: SparkSession) -> tuple[BoostedTrees, dict[str, float]]:
    """Boosted trees for the proposals, and per kind the least score that is precise on held-out examples."""
    def features(seed: int) -> list[tuple[str, list[float], int]]:
        rows = spark.createDataFrame(labelled_examples(seed), "text string, kind string, label int").coalesce(1)
        # part of an account number that looks like a phone number is none
        spans = rows.select(F.explode(proposed_spans(F.col("text"))).alias("s"), F.expr("IF(s.kind = kind, label, 0)").alias("label"))
        return [(r["kind"], r["x"], r["label"]) for r in spans.select("s.kind", "s.x", "label").collect()]  # a few thousand
    train, held = features(1), features(2)
    model = fit_boosted_trees(spark, [x for _, x, _ in train], [y for _, _, y in train])
    return model, calibrate(model, held)


def calibrate(model: BoostedTrees, held: list[tuple[str, list[float], int]]) -> dict[str, float]:
    """Per kind the lowest threshold from which on at least ``PRECISION`` of the held-out spans are personal."""
    import numpy as np

    scores = model.probability(np.array([x for _, x, _ in held]))
    limits = {}
    for kind in PROPOSALS:
        ranked = sorted(((s, y) for s, (k, _, y) in zip(scores, held) if k == kind), reverse=True)
        limits[kind], right = 1.0, 0
        for n, (score, label) in enumerate(ranked, 1):
            right += label
            if right >= PRECISION * n and (n == len(ranked) or ranked[n][0] < score):
                limits[kind] = float(score)
    return limits


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data of every document.

    Returns the columns ``keep`` (default: all), then email, ip, card and phone
    (strict spans), added (accepted proposals that overlap no strict span and no
    proposal with a higher score); a span has kind, start and end (code points, end
    exclusive) and hit.
    """
    model, limits = fit_selector(docs.sparkSession)
    results = [*BASE_KINDS, "added"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results]
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    limit = "CASE s.kind " + " ".join(f"WHEN '{k}' THEN {v!r}D" for k, v in limits.items()) + " END"
    scored = f"transform(proposed, s -> struct(s.kind, s.start, s.end, s.hit, {model.sql(lambda i: f's.x[{i}]')} AS score))"
    rows = rows.withColumns({**strict_spans(F.col("body")), "proposed": proposed_spans(F.col("body"))}) \
        .withColumn("strict", F.concat(*BASE_KINDS)).drop("body") \
        .withColumn("accepted", F.expr(f"filter({scored}, s -> s.score >= {limit})")) \
        .withColumn("added", F.expr(f"""coalesce(transform(filter(accepted, s ->
            NOT exists(strict, b -> b.start < s.end AND s.start < b.end) AND
            NOT exists(accepted, b -> b.start < s.end AND s.start < b.end AND (b.score, b.kind, b.start) > (s.score, s.kind, s.start))),
            s -> struct(s.kind, s.start, s.end, s.hit)), cast(array() AS array<{SPAN}>))"""))
    return rows.select("row.*", *results)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans count as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        label = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["out"]).otherwise(label).alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, sf_dir, "documents"), keep=["doc_id"])

    def listed(*kinds: str) -> Column:
        return F.array_join(F.transform(F.concat(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(*BASE_KINDS), 256).alias("base_sha256"), listed(*BASE_KINDS, "added").alias("spans"))
