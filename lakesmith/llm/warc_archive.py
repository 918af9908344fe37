"""Content-addressed web archive: payload bytes once, record headers exactly, records rebuilt by joins.

An archive is two tables.  ``payloads`` holds every distinct payload once,
under its SHA-256 digest; ``headers`` holds the exact header bytes of every
WARC record with the digest of its payload.  Reading verifies each stored
payload against its digest before any record is rebuilt from it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.storage import stored
from lakesmith.session import storage_root

NO_CAPTURE_TIME = "1970-01-01T00:00:00Z"
_RECORD_ID = "urn:page:"
_END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32: each 5 hexadecimal digits are 4 digits to the base of 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(captured_at: str) -> Column:
    """WARC and HTTP header of a record, up to where its payload begins."""
    http = F.concat(F.lit(_END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.col("payload_bytes").cast("string"), F.lit(_END * 2))
    response = F.col("refers_to").isNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    record = lambda page: F.concat(F.lit(f"<{_RECORD_ID}"), page.cast("string"), F.lit(">"))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    identical = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit("WARC/1.1" + _END),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, "").otherwise(F.concat(line("WARC-Refers-To", record(F.col("refers_to"))),
                                                line("WARC-Profile", F.lit(identical)))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(response, F.col("payload_bytes")).otherwise(0)).cast("string")),
        F.lit(_END), http)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: str = NO_CAPTURE_TIME) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page in a new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id becomes a response and the others revisit it.
    A null html is an empty payload, a null url leaves its header line out,
    and repeated rows are archived as often as they occur.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    payloads = pages.select("page_id", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Only the first page of each payload leaves a map task, however often the payload occurs.
    once = Window.partitionBy("digest").orderBy("page_id")
    (payloads.withColumn("_n", F.row_number().over(once)).filter("_n = 1").select("digest", "payload")
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    index = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), base32_sha1(payload).alias("sha1"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = (pages.select("page_id", F.sha2(payload, 256).alias("digest"))
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("_n")).filter("_n > 1"))
    revisit = (F.col("page_id") != F.col("first_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    (index.join(first, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("first_id")))
     .select("digest", _header(captured_at).alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def _verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("archived payload does not match its digest "), F.col("digest")))
    return spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(intact, F.col("payload")).otherwise(damaged))


def _is_response() -> Column:
    return F.col("header").startswith(f"WARC/1.1{_END}WARC-Type: response")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every response as archived, rebuilt from its ``header`` and its verified ``payload``."""
    headers = spark.read.parquet(f"{folder}/headers").filter(_is_response())
    return headers.join(_verified_payloads(spark, folder), "digest").select("header", "payload")


def read_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Every revisit as archived: a ``header`` alone."""
    return spark.read.parquet(f"{folder}/headers").filter(~_is_response()).select("header")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as archived: its ``header``, and its ``payload`` where it is a response."""
    return read_responses(spark, folder).unionByName(read_revisits(spark, folder).withColumn("payload", F.lit("")))


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive's records as gzipped WARC files to a new folder ``target``."""
    (read_records(spark, folder).select(F.concat("header", "payload").alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").text(target))


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive holds for each page, read from its rebuilt records.

    A response's size and digest are those of its payload's bytes, and a
    header that states another digest is an error.  A revisit has those of the
    response that it refers to, without which it is an error.
    """
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    page = field(rf"\r\nWARC-Record-ID: <{_RECORD_ID}(-?\d+)>").cast("long").alias("page_id")
    stated = field(r"\r\nWARC-Payload-Digest: sha1:(\w+)\r\n")
    kind = field(r"^WARC/1.1\r\nWARC-Type: (\w+)").alias("record_type")
    fail = lambda message: F.raise_error(F.lit(message))

    sha1 = base32_sha1(F.col("payload"))
    responses = stored(read_responses(spark, folder).select(
        page, F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(stated == sha1, sha1).otherwise(fail("a header states another digest than its payload's")).alias("payload_digest"),
        kind), "responses")
    # A page archived twice may have two responses, with equal payloads or not.
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    refers_to = field(rf"\r\nWARC-Refers-To: <{_RECORD_ID}(-?\d+)>").cast("long").alias("refers_to")
    revisits = (read_revisits(spark, folder).select(page, stated.alias("payload_digest"), kind, refers_to)
                .join(originals, ["refers_to", "payload_digest"], "left"))
    size = F.coalesce("payload_bytes", fail("a revisit refers to no archived response").cast("long"))
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits.withColumn("payload_bytes", size))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in ``folder`` and return what the archive then holds for each."""
    target = f"{storage_root(spark)}/archive-{uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return record_index(spark, target)
