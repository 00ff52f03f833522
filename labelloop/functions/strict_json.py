"""Text that must be exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The variant of ``text`` when it is one JSON object and nothing else, otherwise null.

    Spark's parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of an array that ends in the text's own hash: anything after
    the object either breaks the array or moves the hash from its place.
    """
    mark = F.xxhash64(text)
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(v, "$[0]", "variant")
    alone = (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2) & (F.try_variant_get(v, "$[1]", "bigint") == mark)
    return F.when(alone & F.startswith(F.schema_of_variant(first), F.lit("OBJECT")), first)


def not_blank(text: Column) -> Column:
    """Whether the text holds more than white space."""
    return ~text.rlike(r"^\s*$")
