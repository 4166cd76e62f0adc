"""WARC archives in which equal payloads are stored once.

Records get the SHA-1 digest of their payload. Only digests and ids are
shuffled to find the original of each payload; all others become revisit
records, which have headers but no payload. Archives are written as text files
that end each record with two line breaks, as the format has it, so Spark writes
and reads them in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
# Whole files are read by one task each.
RECORDS_PER_FILE = 5000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """SHA-1 digest in base32: five hex digits make four of base32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` (page_id, payload_digest, payload_bytes, ...) with ``refers_to``.

    Of records with equal payloads of at least ``min_bytes``, that with the
    smallest page_id is the original and has a null ``refers_to``; should several
    have that id, so have they all. Others refer to it. Records without an id
    are originals only where none has one.
    """
    first = (headers.where(F.col("payload_bytes") >= min_bytes)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first")))
    return (headers.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
            .drop("first"))


def _record() -> Column:
    """One record: its headers, an empty line and, unless it is a revisit, its payload."""
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    original = F.col("refers_to").isNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(original, "response").otherwise("revisit")),
        F.when(F.col("page_id").isNotNull(), line("WARC-Record-ID", urn("page_id"))).otherwise(""),
        line("WARC-Target-URI", uri),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(original, "").otherwise(F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", urn("refers_to")))),
        line("Content-Length", F.when(original, F.col("payload_bytes")).otherwise(0).cast("string")),
        F.lit("\r\n"), F.when(original, F.col("payload")).otherwise(""))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to new archives in ``folder``.

    A null payload counts as an empty one. The payload itself is shuffled only
    to meet its header.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"payload_digest": sha1_base32(F.col("payload")),
                             "payload_bytes": F.octet_length("payload").cast("long")})
    (resolve_revisits(rows, min_bytes).select(_record().alias("value"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an archive."""
    at = 0
    while at < len(data):
        stop = data.index(_END.encode(), at)
        lines = data[at:stop].decode("utf-8", "surrogatepass").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = stop + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, payload_digest, payload_bytes, refers_to, content) of
    every record in ``folder``. ``payload_bytes`` is the length of the full payload, also
    for a revisit, whose content is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        def page(urn: str | None) -> int | None:
            return int(urn.strip("<>").rsplit(":", 1)[1]) if urn else None

        for batch in batches:
            for file in batch.column(0):
                rows = [(page(h.get("WARC-Record-ID")), h["WARC-Target-URI"], h["WARC-Type"],
                         h["WARC-Payload-Digest"].removeprefix("sha1:"), int(h["X-Payload-Length"]),
                         page(h.get("WARC-Refers-To")), content)
                        for h, content in parse_records(gzip.decompress(file.as_py()))]
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(
                            zip(*rows[i:i + 500]),
                            (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(),
                             pa.int64(), pa.binary()))],
                        names=["page_id", "url", "record_type", "payload_digest", "payload_bytes",
                               "refers_to", "content"])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
            .select("content").mapInArrow(
                run, "page_id BIGINT, url STRING, record_type STRING, payload_digest STRING, "
                     "payload_bytes BIGINT, refers_to BIGINT, content BINARY"))
