"""Web archives (WARC 1.1): writing, reading and replacing repeated payloads by revisit records.

An archive is a folder of files that Spark writes and reads on any file
system it knows.  Every record has a fresh header; a page whose payload
another page already has is stored as a revisit record without the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import stored
from postwave.session import new_run_dir
from postwave.sources.tables import read_table

LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 5000
# Repeated payloads (an id and a digest each) that are broadcast; more are joined by a shuffle of the pages.
MAX_BROADCAST_ROWS = 1_000_000
ID_PREFIX = "urn:x-page:"
RECORD_SCHEMA = ("page_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")


def resolve_revisits(pages: DataFrame, id_col: str, digest_col: str, bytes_col: str,
                     least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest id with the same payload digest, null for that page itself.

    Only ids and digests are grouped.  Payloads under ``least_bytes`` refer to nothing.  A page with a null id
    refers to one that has an id, if there is any.
    """
    first = (pages.where(F.col(bytes_col) >= least_bytes).groupBy(F.col(digest_col).alias("_digest"))
             .agg(F.min(id_col).alias("_first"), F.count("*").alias("_n")).where("_n > 1 and _first is not null").drop("_n"))
    first = stored(first, "repeated_payloads")
    if first.count() <= MAX_BROADCAST_ROWS:
        first = F.broadcast(first)
    repeated = F.col("_first").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("_first")) & (F.col(bytes_col) >= least_bytes)
    return pages.join(first, F.col(digest_col) == F.col("_digest"), "left").withColumn(
        "refers_to", F.when(repeated, F.col("_first"))).drop("_digest", "_first")


def _record(url: Column, id_col: str, payload: str) -> Column:
    """One record without its last line end."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col(payload))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col(id_col))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("urn:x-unknown")), r"[\x00-\x20]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", name(F.col("refers_to"))))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of ``pages`` to the new folder ``path``, repeated payloads once.

    The payload is the text in UTF-8, empty for null.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    records = resolve_revisits(rows, "id", "payload_digest", "payload_bytes")
    # Spark ends each row with a line end, the second of the two that end a record.
    records.select(_record(F.col("url"), "id", "payload").alias("value")).write.option(
        "maxRecordsPerFile", records_per_file).text(path, lineSep="\r\n")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an archive file."""
    at = 0
    while content[at:at + 5] == b"WARC/":
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        yield headers, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4
    if at < len(content):
        raise ValueError(f"no archive record at byte {at}")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archive files below ``path``.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload of
    response records; revisit records repeat those of the page they refer to.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(content):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    known = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:])
                    rows.append((
                        headers["warc-record-id"].strip("<>").removeprefix(ID_PREFIX), headers["warc-type"],
                        headers["warc-target-uri"], headers.get("warc-refers-to", "").strip("<>").removeprefix(ID_PREFIX) or None,
                        headers["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                        int(known[b"content-length"]) if revisit else len(payload),
                        payload if with_payload and not revisit else None))
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD_SCHEMA.split(", ")])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(records, RECORD_SCHEMA)


def restore_payloads(records: DataFrame) -> DataFrame:
    """``records`` of ``read_archives`` with the payloads of revisit records, taken from the responses that have them.

    A revisit record gets the payload with its digest or, as archives may use other digests, that of the record it
    refers to; null if ``records`` has neither.
    """
    revisits = records.where("record_type = 'revisit'").drop("payload")
    responses = records.where("record_type = 'response'")

    def payloads(key: str, wanted: str, name: str) -> DataFrame:
        """Payloads of the responses that revisits ask for, one per key."""
        asked = revisits.select(F.col(wanted).alias(key)).distinct()
        return responses.join(asked, key, "left_semi").select(F.col(key).alias(f"_{name}"), F.col("payload").alias(name)).dropDuplicates([f"_{name}"])

    restored = (revisits
                .join(payloads("payload_digest", "payload_digest", "same"), F.col("payload_digest") == F.col("_same"), "left")
                .join(payloads("page_id", "refers_to", "referred"), F.col("refers_to") == F.col("_referred"), "left")
                .withColumn("payload", F.coalesce("same", "referred")))
    return records.where("record_type != 'revisit'").unionByName(restored.select(*records.columns))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to archives, read those back and return what each record holds."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, table_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
