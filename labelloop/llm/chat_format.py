r"""Chat formatting with a prefix tree: turns that conversations share are written once.

Conversations that begin with the same turns share those turns' nodes.  The packed
output lists every node's text once, in depth-first order, one row for each unbroken
branch.  A branch carries the position of its first character within its conversation,
and the intervals of the packed output that it may attend to: those of its ancestors.  A model
that trains on the packed output sees exactly the separate conversations.

Template: ``### role: text</turn>`` and a line end per turn.  Inside roles and texts
the characters that could form a marker are escaped: a backslash as ``\b``, ``<`` as
``\l``, ``#`` as ``\h`` and ``:`` (in roles only) as ``\c``.  Every backslash of the
output thus starts an escape, and undoing them in reverse order restores the text.

Defined results: null roles and texts are empty ones; turns follow their number, equal
numbers follow role and text; a null conversation id is one conversation; conversations
that are equal share all nodes; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.llm.store import materialize

ESCAPES = [("\\", "\\b"), ("<", "\\l"), ("#", "\\h")]
HEAD, COLON, END = "### ", ": ", "</turn>\n"


def escaped(text: Column, role: bool = False) -> Column:
    for char, code in [*ESCAPES, *([(":", "\\c")] if role else [])]:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescaped(text: Column, role: bool = False) -> Column:
    for char, code in reversed([*ESCAPES, *([(":", "\\c")] if role else [])]):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Per conversation its formatted turns and the tree nodes it runs through.

    ``turns``: conv_id, turn, role, text.  A node's id is the hash of all turns up to it,
    so equal ids mean equal beginnings.  ``upto`` counts the characters up to its end.
    """
    body = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(HEAD), escaped(F.coalesce("role", F.lit("")), role=True), F.lit(COLON))
    rows = turns.select("conv_id", F.struct("turn", F.concat(head, body, F.lit(END)).alias("segment"),
                                            F.length(head).alias("loss_from"), F.col("role").eqNullSafe("assistant").alias("trained")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    path = F.expr("""aggregate(turns, cast(array() AS array<struct<node: string, upto: bigint>>), (path, t) ->
        concat(path, array(named_struct('node', md5(concat(coalesce(get(path, size(path) - 1).node, ''), t.segment)),
                                        'upto', coalesce(get(path, size(path) - 1).upto, 0L) + length(t.segment)))))""")
    return whole.withColumn("path", path).withColumn("last", F.element_at("path", -1)["node"])


def pack_conversations(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The packed output, and where in it each distinct conversation ends.

    A row of the packed output is a branch: the turns that a conversation adds to those
    before it in depth-first order.  Columns: segment, start and end (its interval in the
    packed output), position (of its first character in the conversation), attends (the
    intervals of its ancestors), loss (the intervals that are trained on).

    Of a node's children, the one that most conversations run through comes first and
    continues its parent's branch.  So every other step down the tree at least halves the
    conversations below, and a branch has at most log2(conversations) ancestor intervals.

    The second table has the ``last`` node of a conversation, and the start of its last
    branch and the end of the conversation there.
    """
    whole = materialize(paths.groupBy("last").agg(F.first(F.struct("turns", "path")).alias("c")).select("last", "c.*"), "chat-distinct")
    steps = whole.select("last", F.posexplode("path.node").alias("depth", "node"))
    common = steps.groupBy("node").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    shared = steps.join(common, "node").groupBy("last").agg(
        F.array_sort(F.collect_list(F.struct("depth", (-F.col("held")).alias("rank"), "node"))).alias("shared"))
    # a conversation that others continue adds no branch: it ends within one of theirs
    tips = whole.select("last", "path").join(shared, "last", "left") \
        .withColumn("shared", F.coalesce("shared", F.array().cast(shared.schema["shared"].dataType))).filter("size(shared) < size(path)")
    alone = F.struct(F.size("shared").alias("depth"), F.lit(-1).cast("long").alias("rank"), F.col("last").alias("node"))
    ordered = tips.select("last", "path.upto", F.concat("shared", F.array(alone)).alias("route"))
    ordered = materialize(ordered.repartitionByRange("route").withColumn("range", F.spark_partition_id()), "chat-order")
    ends = ordered.groupBy("range").agg(F.max("route").alias("last_route")) \
        .select("range", F.lag("last_route").over(Window.orderBy("range")).alias("earlier"))
    before = F.coalesce(F.lag("route").over(Window.partitionBy("range").orderBy("route")), "earlier")
    known = F.coalesce(F.size(F.array_intersect("route.node", F.col("before")["node"])), F.lit(0))
    branches = ordered.join(ends, "range").withColumn("before", before).withColumn("known", F.when(F.col("before").isNull(), 0).otherwise(known)) \
        .withColumn("position", F.expr("IF(known = 0, 0L, upto[known - 1])")).withColumn("size", F.element_at("upto", -1) - F.col("position"))
    placed = bucketed_running_sum(branches.drop("before", "earlier").withColumn("all", F.lit(0)), ["all"], "range", [F.col("route")], ["size"])
    placed = materialize(placed.select("last", "route", "upto", "known", "position", (F.col("size_cum") - F.col("size")).alias("start"),
                                       F.col("size_cum").alias("end")), "chat-placed")
    # nodes that several conversations run through: the branch that holds them, and their end there
    nodes = placed.select("start", F.explode(F.expr("""transform(filter(slice(route, 1, size(route) - 1), r -> r.depth >= known),
        r -> struct(r.node AS node, start - position + upto[r.depth] AS end))""")).alias("n")).select("n.node", "start", "n.end")
    above = placed.select("last", F.explode(F.expr("slice(route.node, 1, known)")).alias("node")).join(nodes, "node") \
        .groupBy("last", "start").agg(F.max("end").alias("end")) \
        .groupBy("last").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("attends"))
    packed = placed.drop("route", "upto").join(above, "last", "left").join(whole, "last").select(
        F.expr("array_join(transform(slice(turns, known + 1, size(turns)), t -> t.segment), '')").alias("segment"), "start", "end", "position",
        F.coalesce("attends", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("attends"),
        F.expr(f"""transform(filter(sequence(known, size(turns) - 1), i -> turns[i].trained), i -> struct(
            start - position + path[i].upto - length(turns[i].segment) + turns[i].loss_from AS start,
            start - position + path[i].upto - {len(END)} AS end))""").alias("loss"))
    places = nodes.withColumnRenamed("node", "last").join(whole.select("last"), "last", "left_semi") \
        .unionByName(placed.select("last", "start", "end"))
    return packed, places


def read_conversations(packed: DataFrame, places: DataFrame) -> DataFrame:
    """Every distinct conversation as the packed output holds it.

    A conversation is what its last branch attends to, and that branch up to the
    conversation's end.  Columns: last (its last node), formatted, turns (role, text),
    trained (the unescaped texts under the loss mask, joined).
    """
    seen = places.join(packed.select("start", "attends"), "start") \
        .select("last", F.explode(F.concat("attends", F.array(F.struct("start", "end")))).alias("s")).select("last", "s.start", F.col("s.end").alias("until"))
    parts = seen.join(packed.select("start", "position", "segment", "loss"), "start").select("last", F.struct(
        "position", F.expr("substring(segment, 1, cast(until - start AS int))").alias("segment"),
        F.expr("""transform(filter(loss, l -> l.end <= until), l ->
            substring(segment, cast(l.start - start AS int) + 1, cast(l.end - l.start AS int)))""").alias("under_mask")).alias("part"))
    whole = parts.groupBy("last").agg(F.array_sort(F.collect_list("part")).alias("s"))
    formatted = F.array_join("s.segment", "")
    texts = F.filter(F.split(formatted, END), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, COLON, 1)
        return F.struct(unescaped(F.substring(role, F.lit(len(HEAD) + 1), F.length(role)), role=True).alias("role"),
                        unescaped(F.substring(part, F.length(role) + len(COLON) + 1, F.length(part))).alias("text"))
    trained = F.array_join(F.transform(F.flatten("s.under_mask"), lambda m: unescaped(m)), "")
    return whole.select("last", formatted.alias("formatted"), F.transform(texts, turn).alias("turns"), trained.alias("trained"))


def format_round_trip(turns: DataFrame) -> DataFrame:
    """Pack all conversations and digest what is read back from the packed output."""
    paths = materialize(conversation_paths(turns), "chat-paths")
    packed, places = pack_conversations(paths)
    back = read_conversations(materialize(packed, "chat-packed"), places)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digests = back.select("last", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    return paths.select("conv_id", "last").join(materialize(digests, "chat-digests"), "last").drop("last")
