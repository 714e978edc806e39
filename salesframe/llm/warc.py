"""WARC archives: written from web pages, and read back by verified chains of record boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.common import stored

#: The line that every record begins with. It can also stand in a payload.
MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this many bytes are always stored: a reference would be no shorter.
LEAST_REVISIT = 100


def write_archives(pages: DataFrame, path: str, records: int = 2000) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzip files of at most ``records`` under ``path``.

    Of pages with equal payloads of at least 100 bytes the one with the smallest page_id is
    stored as a response, and the others as revisits that refer to it. A null html is an empty
    payload; a null url is written as ``about:blank``. Rows that repeat a page_id and its
    payload are all stored; pages without an id refer to others but aren't referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    first = stored(rows.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
                   .select("digest", "first"), "repeated")
    joined = rows.join(first, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "")
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))

    def header(kind: Column, size: Column, *more: Column) -> Column:
        now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        return F.concat(F.lit(f"{MAGIC}WARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:page:"), name,
                        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Date: "), now,
                        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), *more,
                        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), size.cast("string"),
                        F.lit(END + HTTP))

    refers = F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(f">\r\nWARC-Profile: {REVISIT}"))
    record = F.when(again, header(F.lit("revisit"), F.lit(len(HTTP)), refers)).otherwise(
        F.concat(header(F.lit("response"), F.col("bytes") + len(HTTP)), F.col("payload")))
    joined.select(record).write.option("lineSep", END).option("maxRecordsPerFile", records).option("compression", "gzip").text(path)


#: What places a piece: its file, the split of the file that it was read in, and its row there.
PLACE = ["file", "split", "row"]


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the magic lines of all archives, with its size and the fields of its header.

    Files are read in splits of any size. Everything else about the archives follows from these
    few fields, so the texts are stored here and moved once more, when their records are put together.
    """
    read = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), "value", (F.octet_length("value") + len(MAGIC)).alias("size"),
        F.substring_index("value", END, 1).alias("header"))
    kind, urn = field("WARC-Type"), "<urn:page:|>"
    head = F.octet_length("header") + len(END)
    http = F.octet_length(F.substring_index(F.substring_index("value", END, 2), END, -1)) + len(END)
    length = field("Content-Length").try_cast("long")
    return stored(read.select(
        *PLACE, "value", "size", (len(MAGIC) + head + length + len(END)).alias("length"), (length - http).alias("payload_bytes"),
        F.regexp_replace(field("WARC-Record-ID"), urn, "").alias("record_id"), kind.alias("record_type"),
        field("WARC-Target-URI").alias("url"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("stated_digest"),
        F.when(kind == "revisit", F.regexp_replace(field("WARC-Refers-To"), urn, "")).alias("refers_to")), "pieces")


def placed(read: DataFrame) -> DataFrame:
    """Each of the ``pieces`` with the offset ``at`` of the magic line before it, and that of the record it announces next.

    An offset is the size of all pieces before it: those of its own split, and the sums of the splits before.
    """
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file", "split").agg(F.sum("size").alias("size")) \
        .select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("base") + F.col("inner") - len(MAGIC)
    return read.select(*PLACE, "length", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("inner")) \
        .join(splits, ["file", "split"]).select(*PLACE, at.alias("at"), (at + F.col("length")).alias("next")).where("at >= 0")


def reachable(candidates: DataFrame) -> DataFrame:
    """The (file, at) of ``candidates`` (file, at, next) that a chain of successors reaches from each file's start.

    Pointer jumping: every round adds the records that the known ones point to and doubles
    the reach of all pointers, so a file of n records takes log2(n) rounds.
    """
    found = candidates.where("at = 0").select("file", "at")
    jumps = stored(candidates.select("file", "at", "next")
                   .join(candidates.select("file", F.col("at").alias("next")), ["file", "next"], "left_semi"), "jumps")
    while not jumps.isEmpty():
        ahead = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = stored(found.unionAll(ahead).distinct(), "reached")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "at", F.col("far").alias("next")), "jumps")
    return found


def field(name: str) -> Column:
    """A header field's value, empty if there is none."""
    return F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Returns record_id, record_type, url, payload (null for revisits), payload_bytes,
    payload_digest and refers_to. Every magic line is a candidate for a record, and its
    length field points to the next one; only candidates on the chain from the file's start
    are records, so a magic line inside a payload never splits it. A revisit has the size
    of the payload that it refers to. An empty folder of archives gives no rows.
    """
    read = pieces(spark, path)
    parts = stored(placed(read), "places")
    starts = reachable(parts.select("file", "at", "next").where("next is not null"))
    up_to = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = stored(parts.join(starts.select("file", "at", F.col("at").alias("start")), ["file", "at"], "left")
                   .withColumn("start", F.last("start", ignorenulls=True).over(up_to)), "owned")
    several = owned.where("at <> start").select("file", "start").distinct()  # records with a magic line inside
    # These are few as a rule, and then Spark sends their places to the texts; only their own texts move.
    parted = stored(owned.join(several, ["file", "start"], "left_semi").select(*PLACE, "at", "start"), "parted")
    heads = ["record_id", "record_type", "url", "payload_bytes", "stated_digest", "refers_to"]
    whole = read.join(parted, PLACE).groupBy("file", "start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("value"),
        F.min_by(F.struct(*heads), "at").alias("head")).select("value", "head.*")
    # What stands before a file's first magic line belongs to no record.
    records = read.where("value <> ''").join(parted, PLACE, "left_anti").select("value", *heads).unionByName(whole)
    # The payload follows the record's header and that of the HTTP answer.
    skipped = F.octet_length(F.substring_index("value", END, 2)) + len(END)
    payload = F.when(F.col("record_type") == "response", F.substring(
        F.col("value").cast("binary"), skipped + 1, F.col("payload_bytes").cast("int")).cast("string"))
    records = records.withColumn("payload", payload).select(
        *heads, "payload", F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"))
    sizes = stored(records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"), "stated_digest")
                   .agg(F.max("payload_bytes").alias("referred")), "sizes")
    return records.join(sizes, ["refers_to", "stated_digest"], "left").select(
        "record_id", "record_type", "url", "payload",
        F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(F.col("referred")).alias("payload_bytes"),
        "payload_digest", "refers_to")
