"""Pages as WARC archives: writing with revisit records, and reading by boundary chains.

An archive is read in parallel pieces that begin at any ``WARC/1.0`` line, also one
inside a payload.  Every piece is a candidate record that names the offset of its
successor.  Pointer jumping from the start of each file keeps the records on the
chain and drops the others, whatever a payload holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import Scratch

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: The RFC 4648 base32 alphabet.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: 20 bits at a time, which are five hex digits and four base32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archive(scratch: Scratch, pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", smallest: int = 0) -> None:
    """Write one record per page; pages whose payload equals that of a larger page_id become revisits of the largest.

    Payloads under ``smallest`` bytes are always written whole.  Null html is an empty
    payload.  A revisit has the headers of its response but no payload.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    digest = base32_sha1(body.cast("binary"))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body"), digest.alias("digest"), F.octet_length(body).alias("size"))
    slim = scratch.write(rows.select("digest", "id", "size"), "digests")
    shared = slim.where(F.col("size") >= smallest).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = scratch.write(shared.select("digest", "first"), "shared")
    repeats = slim.join(shared, "digest").where(F.col("id") < F.col("first")).select("id", "digest", "first").distinct()
    records = rows.join(scratch.write(repeats, "repeats"), ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("body")))
    header = F.concat(
        F.lit(MAGIC),
        F.when(revisit, F.concat(F.lit("WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\n"))).otherwise(F.lit("WARC-Type: response\r\n")),
        F.lit("WARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Length: "),
    )
    # Spark's text writer ends each row with the line separator, which here is the end of a record.
    records.select(F.concat(header, F.octet_length(block), F.lit(END), block).alias("value")).write.option("lineSep", END).text(path)
    scratch.drop("digests", "shared", "repeats")


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(scratch: Scratch, path: str) -> DataFrame:
    """The records of all archives under ``path``: header and block (as binary).

    Records may hold any bytes, also whole records within their payload.  A record that
    is cut off or states no length ends its file: it and what follows are left out.
    """
    text = scratch.spark.read.option("lineSep", MAGIC).text(path)
    header = F.substring_index("value", END, 1)
    length = F.expr("try_cast(length AS long)")
    pieces = text.select(
        F.monotonically_increasing_id().alias("nth"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length(F.col("value").cast("binary")) + len(MAGIC)).cast("long").alias("size"),
        F.octet_length(header).alias("head"),
        _field(header, "Content-Length").alias("length"),
        F.col("value").cast("binary").alias("bytes"),
    )
    pieces = pieces.withColumn("span", len(MAGIC) + F.col("head") + len(END) + length + len(END)).drop("length")
    # Another scan may cut the files into other splits and number the pieces anew, so they are
    # numbered once and stored with their bytes.
    pieces = scratch.write(pieces, "pieces", compression="zstd")
    slim = pieces.drop("bytes")
    # Offset: the bytes before a piece in its split and in the splits before it. The first piece of
    # a file ends with the first magic; every other piece starts with one.
    splits = slim.groupBy("file", "split").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"), (F.sum("total").over(Window.partitionBy("file")) - len(MAGIC)).alias("end"))
    within = Window.partitionBy("file", "split").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0)) - len(MAGIC)
    placed = slim.join(splits, ["file", "split"]).withColumn("offset", offset).where("offset >= 0")
    placed = scratch.write(placed.select("nth", "file", "offset", "size", (F.col("offset") + F.col("span")).alias("next"), "end"), "offsets")
    jumps = placed.where(F.col("next") <= F.col("end")).select("file", "offset", "next")
    starts = _reachable(scratch, jumps).withColumn("start", F.lit(True))
    # Most records are one piece. The others, and the pieces inside them, are told apart here.
    upto = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    owned = placed.join(starts, ["file", "offset"], "left").withColumn("owner", F.max(F.when(F.col("start"), F.struct("offset", "next"))).over(upto))
    whole = F.coalesce(F.col("start") & (F.col("next") <= F.col("offset") + F.col("size")), F.lit(False))
    others = owned.where(~whole).select("nth", "file", "offset", F.col("owner.offset").alias("record"), (F.coalesce(F.col("offset") < F.col("owner.next"), F.lit(False))).alias("used"))
    others = scratch.write(others, "others")
    first = slim.groupBy("file").agg(F.min(F.struct("split", "nth")).alias("lead")).select("lead.nth")
    apart = scratch.write(others.select("nth").union(first), "apart")  # its known size spares a shuffle of all bytes
    alone = pieces.join(apart, "nth", "left_anti").select("bytes")
    parts = pieces.join(others.where("used"), "nth").groupBy(others["file"], "record").agg(F.sort_array(F.collect_list(F.struct("offset", "bytes"))).alias("parts"))
    magic = F.lit(MAGIC).cast("binary")
    glued = F.aggregate(F.slice("parts", F.lit(2), F.size("parts") - 1), F.get("parts", F.lit(0))["bytes"], lambda a, p: F.concat(a, magic, p["bytes"]))
    records = alone.union(parts.select(glued)).withColumn("header", F.substring_index(F.col("bytes").cast("string"), END, 1))
    start = F.octet_length("header") + len(END) + 1
    stated = _field(F.col("header"), "Content-Length").cast("int")
    return records.select("header", F.substring("bytes", start, stated).alias("block"))


def _reachable(scratch: Scratch, jumps: DataFrame) -> DataFrame:
    """(file, offset) of the records on the chain from the start of each file, by pointer jumping.

    ``jumps`` leads from each candidate to its successor.  Each step doubles the
    length of the jumps and the part of the chain that is known.
    """
    candidates = jumps.select("file", "offset")
    most = jumps.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    known = jumps.where("offset = 0").select("file", "offset")
    for step in range((most.bit_length() + 1) // 2):
        for _ in range(2):  # two doublings for each table written
            ahead = known.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
            further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("far"))
            known = known.union(ahead)
            jumps = jumps.join(further, ["file", "next"]).select("file", "offset", F.col("far").alias("next"))
        both = known.withColumn("next", F.lit(None).cast("long")).union(jumps)
        both = scratch.write(both, f"jumps-{step}")
        known, jumps = both.where("next IS NULL").select("file", "offset"), both.where("next IS NOT NULL")
        scratch.drop(f"jumps-{step - 1}")
    return known.join(candidates, ["file", "offset"], "left_semi")


def archived_pages(spark: SparkSession, pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Archive all pages, read the archives back and return what each record says about its page."""
    scratch = Scratch(spark, "warc")
    write_archive(scratch, pages, f"{scratch.root}/archive", smallest=smallest)
    records = read_archive(scratch, f"{scratch.root}/archive")
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    payload = F.substring("block", F.octet_length(http) + len(END) + 1, F.octet_length("block"))
    page = lambda name: F.regexp_extract(F.coalesce(_field(F.col("header"), name), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    facts = records.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        _field(F.col("header"), "WARC-Type").alias("record_type"),
        F.regexp_replace(_field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        _field(http, "Content-Length").cast("long").alias("stated_bytes"),
        number(page("WARC-Refers-To")).alias("refers_to"),
        payload.alias("payload"),
    )
    response = F.col("record_type") == "response"
    return facts.select(
        "page_id",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
