"""WARC archives: one record per page, read back over verified record boundaries.

Writing: pages become HTTP response records; of equal payloads only one is
stored and the others are ``revisit`` records that refer to it.  Spark's text
writer lays the records down, one archive per task.

Reading: an archive is cut at every occurrence of the version line, so large
archives are read by many tasks.  A payload can hold that line too (an archived
archive, a page about the format), hence each cut is only a *candidate* record:
its header names the offset of its successor, and pointer jumping from the start
of the file keeps just the candidates that the chain of successors reaches.
Texts cut at a false boundary are put together again.

Defined results: a null payload is stored as an empty one; a null key gives a
record without id (``record_id`` null); repeated rows give one record each, and
all copies that carry the winning key are stored in full; an empty table gives
an empty folder and no rows; other columns are ignored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloop.functions.ranking import bucketed_running_sum
from labelloop.llm.store import materialize
from labelloop.session import cut_lineage, table, work_dir

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"

#: Payloads below this many bytes are always stored in full.
MIN_SHARED_BYTES = 1000


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _uri(value: Column) -> Column:
    """White space and line ends would break a header line, so they are percent-encoded."""
    for char, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        value = F.replace(value, F.lit(char), F.lit(code))
    return value


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_shared: int = MIN_SHARED_BYTES) -> None:
    """Write ``pages`` as WARC files under ``path``.

    Among payloads of at least ``min_shared`` bytes that are equal, the row with
    the largest key is the ``response`` and the others become ``revisit`` records.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), _uri(F.col(url).cast("string")).alias("uri"),
                        body.alias("body"), F.octet_length(body).cast("long").alias("n"),
                        F.sha1(body.cast("binary")).alias("digest"))
    shared = rows.filter(F.col("n") >= min_shared).groupBy("digest") \
        .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("copies")) \
        .filter("copies > 1 AND kept IS NOT NULL").drop("copies")
    # written first: a short list is then broadcast, a long one is joined with skew handling
    rows = rows.join(materialize(shared, "warc-shared"), "digest", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept")) & (F.col("n") >= min_shared)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit(END))
    stored = F.when(revisit, F.lit("")).otherwise(F.col("body"))
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("n"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(VERSION), F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"\r\nWARC-Date: {now}\r\n"),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">")))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"), F.lit(END), http, stored)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after every version line, with its file and a 128-bit mark of its content.

    How files are split among tasks can change from one scan to the next, so pieces are found
    again by their marks, never by their place in a scan.
    """
    return spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.struct(F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value", F.octet_length("value")).alias("b")).alias("mark"))


def _reached(nodes: DataFrame) -> DataFrame:
    """Mark as ``live`` all nodes that a chain of ``next`` reaches from one that is live.

    ``nodes``: file, pos, end, next, live.  Every round doubles the distance a
    pointer spans, so a chain of n nodes takes about log2(n) rounds.
    """
    while not nodes.filter("live AND next IS NOT NULL").isEmpty():
        hops = nodes.select("file", F.col("pos").alias("next"), F.col("next").alias("further"))
        marks = nodes.filter("live AND next IS NOT NULL").select("file", F.col("next").alias("pos"), F.lit(True).alias("hit")).distinct()
        nodes = cut_lineage(nodes.join(hops, ["file", "next"], "left").join(marks, ["file", "pos"], "left").select(
            "file", "pos", "end", F.col("further").alias("next"), (F.col("live") | F.col("hit").isNotNull()).alias("live")))
    return nodes


def _torn_records(placed: DataFrame) -> DataFrame:
    """The records that do not end at the next version line: file, pos and end (null: the end of the file).

    All other pieces lead to the piece after them, so only torn ones need to be followed: from where
    one ends, the chain runs on to the next torn piece.
    """
    torn = cut_lineage(placed.filter(~F.col("span").eqNullSafe(F.col("size"))).select("file", "pos", (F.col("pos") + F.col("span")).alias("end")))
    ends = torn.join(placed.select("file", F.col("pos").alias("end")), ["file", "end"], "left_semi")
    stops = torn.select("file", F.col("pos").alias("at"), F.col("pos").alias("stop"), F.lit(None).cast("long").alias("pos")) \
        .unionByName(ends.select("file", F.col("end").alias("at"), F.lit(None).cast("long").alias("stop"), "pos"))
    onward = Window.partitionBy("file").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hops = stops.withColumn("next", F.min("stop").over(onward)).filter("pos IS NOT NULL").select("file", "pos", F.col("at").alias("end"), "next")
    starts = torn.groupBy("file").agg(F.min("pos").alias("pos")).withColumn("start", F.lit(True))
    nodes = torn.select("file", "pos").join(hops, ["file", "pos"], "left").join(starts, ["file", "pos"], "left") \
        .select("file", "pos", "end", "next", F.col("start").isNotNull().alias("live"))
    return _reached(cut_lineage(nodes)).filter("live").select("file", "pos", "end")


def _whole_records(spark: SparkSession, path: str) -> DataFrame:
    """One row (value) per verified record, without its version line."""
    pieces = _pieces(spark, path)
    header = F.substring_index("value", END, 1)
    content = F.expr(r"try_cast(regexp_extract(substring_index(value, '\r\n\r\n', 1), '(?i)(?:^|\n)Content-Length: *([0-9]+)', 1) AS bigint)")
    size = (F.octet_length("value") + len(VERSION)).cast("long")
    # written at once: blocks and places belong to this scan
    sized = materialize(pieces.select(
        "file", "block", F.monotonically_increasing_id().alias("place"), "mark", size.alias("size"),
        (F.octet_length(header) + len(END) + content + len(END) + len(VERSION)).alias("span")), "warc-pieces")
    first = pieces.filter("value <> ''").select("mark", "value")
    # the text before a file's first version line is empty and no record
    if sized.filter((F.col("size") > len(VERSION)) & ~F.col("span").eqNullSafe(F.col("size"))).isEmpty():
        return first.select("value")
    placed = cut_lineage(bucketed_running_sum(sized, ["file"], "block", [F.col("place")], ["size"])
                         .withColumn("pos", F.col("size_cum") - F.col("size")).filter("pos > 0")
                         .select("file", "block", "mark", "pos", "size", "span"))
    torn = _torn_records(placed)
    # the number of torn records up to a piece names the one that it can be part of
    counted = cut_lineage(bucketed_running_sum(
        placed.join(torn.withColumn("torn", F.lit(1)), ["file", "pos"], "left").fillna(0, ["torn"]),
        ["file"], "block", [F.col("pos")], ["torn"]).select("file", "pos", "end", "mark", "torn", "torn_cum"))
    holders = counted.filter("torn = 1").select("file", "torn_cum", F.col("pos").alias("holder"), F.col("end").alias("until"))
    held = F.col("holder").isNotNull() & (F.col("until").isNull() | (F.col("pos") < F.col("until")))
    owned = counted.join(holders, ["file", "torn_cum"], "left").select(
        "file", "pos", "mark", held.alias("held"), F.when(held, F.col("holder")).otherwise(F.col("pos")).alias("owner"))
    marks = materialize(owned.filter("held").select("mark").distinct(), "warc-cut-marks")
    # records with the content of a cut piece are built here too, whether they are cut or not
    parts = owned.join(marks, "mark", "left_semi").select("file", "owner", "pos", "mark")
    texts = first.join(marks, "mark", "left_semi").dropDuplicates(["mark"])
    joined = parts.join(texts, "mark", "left").groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("value", F.lit("")).alias("value")))).alias("cut"))
    return first.join(marks, "mark", "left_anti").select("value").unionByName(
        joined.select(F.array_join(F.col("cut.value"), VERSION).alias("value")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``.

    Columns: record_id, target_uri, record_type, refers_to, payload (null for
    revisits), payload_bytes and payload_digest (hex SHA-1), both of the full
    payload: computed from what was read, or for revisits as the record states.
    """
    header = F.substring_index("value", END, 1)
    rest = F.expr(r"substring(value, length(substring_index(value, '\r\n\r\n', 1)) + 5)")
    split = _whole_records(spark, path).select(header.alias("header"), rest.alias("rest")) \
        .withColumn("http", F.substring_index("rest", END, 1))
    revisit = _field(F.col("header"), "WARC-Type") == "revisit"
    payload = F.expr("substring(rest, length(http) + 5, length(rest) - length(http) - 8)")
    parsed = split.select(
        _urn(F.col("header"), "WARC-Record-ID").alias("record_id"), _field(F.col("header"), "WARC-Target-URI").alias("target_uri"),
        _field(F.col("header"), "WARC-Type").alias("record_type"), _urn(F.col("header"), "WARC-Refers-To").alias("refers_to"),
        F.when(~revisit, payload).alias("payload"), _field(F.col("http"), "Content-Length").cast("long").alias("stated_bytes"),
        F.replace(_field(F.col("header"), "WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("stated_digest"))
    return parsed.select(
        "record_id", "target_uri", "record_type", "refers_to", "payload",
        F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1(F.col("payload").cast("binary")), "stated_digest").alias("payload_digest"))


def _urn(header: Column, name: str) -> Column:
    return F.regexp_extract(_field(header, name), "<urn:page:(.*)>", 1)


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(table(spark, sf_dir, "pages"), path)
    records = read_archives(spark, path)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
