"""Web pages as WARC archives, written and read in parallel.

Readers split large archives, and the text that opens a record may also stand inside
a page. So each task lists every place where a record may begin and the place where its
successor would, following these links as far as its own part of the file goes. Pointer
jumping from the start of each file then keeps the records that the chain reaches.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from .tables import stored

#: How a record begins, up to the last digit of the version, and how heads and records end.
MAGIC, BLANK = "WARC/1.", "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of bytes in upper-case base32, as archives state it."""
    digest = F.upper(F.sha1(payload))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def field(head: Column, name: str) -> Column:
    """The value of a header field, '' if it is absent."""
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, written: datetime | None = None) -> None:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to files in ``path``.

    The payload is the html, empty where that is NULL. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is a response; the others are revisits that
    refer to it and hold no payload. If that id is repeated, each of its rows is a response,
    as is every page without an id. White space and control characters in a URL are escaped.
    """
    day = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\s\x00-\x1f\x7f]", "%20").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html").cast("binary")))
    # Only payloads of several pages have a row here, so most pages join with nothing.
    copies = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("digest").alias("of"))
                    .agg(F.max("page_id").alias("first"), F.count("page_id").alias("n")).where("n > 1").drop("n"), "copies")

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    again = F.coalesce(F.col("page_id") < F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BLANK))
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "html"))
    revisit = F.concat(line("WARC-Refers-To", urn("first")),
                       line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", day),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.when(again, revisit).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), "block")
    (rows.join(copies, F.col("digest") == F.col("of"), "left").withColumn("http", http).withColumn("block", block)
        .select(record.alias("value")).write.option("lineSep", BLANK).text(path))


def _locate(batches):
    """Adds to the pieces between magics, in file order, where each begins in its part of the
    file (``at``), where that of the next record would (``next``), and the first record of the
    ``chain`` of such links that it continues."""
    step = len(MAGIC)
    part, at, expected = None, 0, {}
    for batch in batches:
        ats, nexts, chains = [], [], []
        for file, start, size, head, content in zip(
                *(batch.column(c).to_pylist() for c in ("file", "part", "size", "head", "content"))):
            if part != (file, start):
                part, at, expected = (file, start), 0, {}
            chain = expected.pop(at, at)
            if content is None or at == start == 0:  # what stands before the first magic is no record
                chain = following = None
            else:
                following = at + head + content + 2 * len(BLANK) + step
                expected.setdefault(following, chain)
            ats.append(at)
            nexts.append(following)
            chains.append(chain)
            at += size + step
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(x, pa.int64()) for x in (ats, nexts, chains))],
            [*batch.schema.names, "at", "next", "chain"])


def _reached(marks: DataFrame) -> DataFrame:
    """The chains of ``marks`` that are reached from the start of their file, and at which
    ``entry``. A chain's records follow each other, so those from its entry on are reached.

    Each round doubles the number of chains that a link skips.
    """
    records = marks.where("next is not null")
    ends = records.groupBy("file", "chain").agg(F.max_by("next", "place").alias("place"))
    links = stored(ends.join(records.select("file", "place", F.col("chain").alias("to")), ["file", "place"])
                   .select("file", "chain", "to", F.col("place").alias("entry")), "archive-links")
    found = stored(records.where(F.col("place") == len(MAGIC)).select("file", "chain", F.col("place").alias("entry")),
                   "archive-chains")
    while not links.isEmpty():
        further = found.select("file", "chain").join(links, ["file", "chain"]).select("file", F.col("to").alias("chain"), "entry")
        found = stored(found.union(further), "archive-chains")
        onward = links.toDF("file", "to", "last", "entry")
        links = stored(links.select("file", "chain", "to").join(onward, ["file", "to"])
                       .select("file", "chain", F.col("last").alias("to"), "entry"), "archive-links")
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files in ``path``.

    ``file`` and ``start`` say where a record begins, ``head`` holds its header and ``block``
    its content. Text inside a record that looks like another one is part of its block. What
    follows a record of wrong length isn't read, nor is one that the end of its file cuts off.
    """
    step, blank = len(MAGIC), len(BLANK)
    scan = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value",
        F.when(F.instr("value", BLANK) > 0, F.substring_index("value", BLANK, 1)).alias("head"))
    content = F.regexp_extract("head", r"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r?$", 1).try_cast("long")
    scan = scan.select("file", "part", "value", F.octet_length("value").cast("long").alias("size"),
                       F.octet_length("head").cast("long").alias("head"), content.alias("content"))
    pieces = stored(scan.mapInArrow(
        _locate, "file string, part long, value string, size long, head long, content long, at long, next long, chain long"),
        "archive-pieces", compression="zstd")

    # A part's first piece begins where the pieces of the parts before it end. Parts and chains
    # are stored, so their sizes are known: as they are few, the texts join them without a shuffle.
    ends = pieces.groupBy("file", "part").agg(F.max(F.col("at") + F.col("size") + step).alias("bytes"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(ends.select("file", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base")), "archive-parts")
    marks = pieces.join(parts, ["file", "part"]).select(
        "file", "size", "head", "content", "value", (F.col("base") + F.col("at")).alias("place"),
        (F.col("base") + F.col("next")).alias("next"), (F.col("base") + F.col("chain")).alias("chain"))
    records = marks.join(_reached(marks), ["file", "chain"]).where("place >= entry")

    whole = F.col("size") >= F.col("head") + F.col("content") + 2 * blank
    one = records.where(whole).select("file", "place", "head", "content", "value")
    # Records with magics inside span several pieces: those up to where the next record begins.
    spans = stored(records.where(~whole).select("file", "place", F.struct("place", "next", "head", "content").alias("span")),
                   "archive-spans")
    so_far = Window.partitionBy("file").orderBy("place")
    inside = stored(marks.select("file", "place").join(spans.select("file").distinct(), "file", "left_semi")
                    .join(spans, ["file", "place"], "left").withColumn("span", F.last("span", ignorenulls=True).over(so_far))
                    .where(F.col("place") < F.col("span.next")), "archive-spans")
    several = (marks.select("file", "place", "value").join(inside, ["file", "place"]).groupBy("file", "span")
               .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("pieces"))
               .select("file", "span.place", "span.head", "span.content", F.array_join("pieces.value", MAGIC).alias("value")))
    data = F.col("value").cast("binary")
    return (one.union(several).where(F.octet_length("value") >= F.col("head") + blank + F.col("content"))
            .select("file", (F.col("place") - step).alias("start"),
                    F.concat(F.lit(MAGIC), F.substring(data, F.lit(1), F.col("head")).cast("string")).alias("head"),
                    F.substring(data, F.col("head") + blank + 1, F.col("content")).alias("block")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all of ``pages`` to archives and list the records that these hold.

    Length and digest of a response are those of its payload as read; a revisit states those
    of the page that it refers to.
    """
    path = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, root, "pages"), path)
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    payload = F.substring(F.col("block"), F.octet_length(http) + len(BLANK) + 1, F.octet_length("block"))
    revisit = F.col("type") == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(field(F.col("head"), name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return (read_archives(spark, path)
            .select("head", "block", http.alias("http"), payload.alias("payload"), field(F.col("head"), "WARC-Type").alias("type"))
            .select(page("WARC-Record-ID").alias("page_id"),
                    F.when(revisit, field(F.col("http"), "Content-Length").try_cast("long"))
                    .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
                    F.when(revisit, F.substring_index(field(F.col("head"), "WARC-Payload-Digest"), ":", -1))
                    .otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
                    F.col("type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")))
