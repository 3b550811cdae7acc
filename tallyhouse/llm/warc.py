"""Writing web pages to WARC archives and reading them back as chunk rows.

A payload never has to fit in one piece.  The writer cuts it into segments,
each a WARC record of its own (``continuation`` after the first), and the
reader turns archives into a chunk table: one row per record and chunk
number, carrying the SHA-1 digest and length of the payload up to there, so
the last chunk of a record vouches for the whole of it.

Equal payloads are stored once: the record with the largest key is the
``response``, the others ``revisit`` it.

Archives are written and read by Spark's text source, with the blank line
that ends WARC headers and records as line separator, so they may lie in any
storage Spark reaches.  They are compressed and thus never split: a task
sees its archives' lines in order and holds one line at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table, text_of
from tallyhouse.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK = "\r\n\r\n"
SEGMENT = 1 << 20
CHUNKS = ("page_id long, record_type string, refers_to long, chunk int, last boolean, "
          "payload_bytes long, payload_digest string, data binary")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the text's UTF-8 bytes in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide for every page whether it is stored or revisits an equal payload.

    Of rows that share payload and largest page_id, the last in storage order is the response.
    Payloads below ``least_bytes`` are always stored.
    """
    rows = pages.withColumn("digest", base32_sha1(F.col("html"))) \
        .withColumn("length", F.octet_length("html").cast("long")) \
        .withColumn("at", F.monotonically_increasing_id())
    chosen = rows.filter(F.col("length") >= least_bytes).groupBy("digest") \
        .agg(F.max(F.struct("page_id", "at")).alias("response")) \
        .select(F.col("digest").alias("_digest"), "response")
    revisit = F.col("response").isNotNull() & (F.col("response.at") != F.col("at"))
    return rows.join(chosen, F.col("digest") == F.col("_digest"), "left").select(
        "at", "page_id", "url", "digest", "length",
        F.when(revisit, F.col("response.at")).alias("refers_at"),
        F.when(revisit, F.col("response.page_id")).alias("refers_to"),
        F.when(~revisit, F.col("html")).alias("html"))


def header(kind: str, length: int, fields: dict[str, object]) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {length}"]
    return "\r\n".join(lines) + BLANK


def page_records(page, date: str) -> Iterator[str]:
    """The WARC records of one page, without their closing blank line."""
    whole = lambda number: None if pd.isna(number) else int(number)
    uri = None if page.url is None else "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in page.url)
    fields = {"WARC-Record-ID": f"<urn:record:{page.at}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{page.digest}", "Payload-Length": page.length, "Page-ID": whole(page.page_id)}
    if page.html is None:
        yield header("revisit", 0, fields | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:record:{int(page.refers_at)}>", "Refers-To-Page-ID": whole(page.refers_to)})
        return
    fields["Content-Type"] = "text/html; charset=utf-8"
    starts = range(0, len(page.html), SEGMENT) or [0]
    for number, start in enumerate(starts, 1):
        piece = page.html[start:start + SEGMENT]
        extra = {"WARC-Segment-Number": number} if len(starts) > 1 else {}
        if number > 1:
            fields = {"WARC-Record-ID": f"<urn:record:{page.at}:{number}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": f"<urn:record:{page.at}>"}
            if number == len(starts):
                extra["WARC-Segment-Total-Length"] = page.length
        yield header("response" if number == 1 else "continuation", len(piece.encode()), fields | extra) + piece


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as compressed WARC files.

    A NULL html is an empty payload; a NULL page_id or url is left out of the record's header.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                for record in page_records(page, date):
                    held.append(record)
                    size += len(record)
                    if size > 4 * SEGMENT:
                        yield pd.DataFrame({"value": held})
                        held, size = [], 0
        yield pd.DataFrame({"value": held})

    cleaned = pages.select("page_id", "url", text_of("html").alias("html"))
    mark_revisits(cleaned, least_bytes).mapInPandas(records, "value string") \
        .write.option("compression", "gzip").option("lineSep", BLANK).text(folder)


class Lines:
    """The byte stream of archives, from rows cut at blank lines."""

    def __init__(self, batches: Iterator[pd.DataFrame]):
        self.rows = (row for batch in batches for row in batch["value"])
        self.held = b""

    def more(self) -> bool:
        row = next(self.rows, None)
        if row is not None:
            self.held += row.encode() + BLANK.encode()
        return row is not None

    def header(self) -> dict[str, str] | None:
        """The next record's fields; None at the end."""
        self.held = self.held.lstrip(b"\r\n")
        while BLANK.encode() not in self.held:
            if not self.more():
                return None
            self.held = self.held.lstrip(b"\r\n")
        block, _, self.held = self.held.partition(BLANK.encode())
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    def payload(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in pieces of at most ``SEGMENT``, at least one."""
        while True:
            while len(self.held) < min(length, SEGMENT) and self.more():
                pass
            piece, self.held = self.held[:min(length, SEGMENT)], self.held[min(length, SEGMENT):]
            length -= len(piece)
            yield piece
            if not length:
                return
            if not piece:
                raise ValueError("an archive ends within a record")


def read_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, rows, size = [part.split()[0] for part in CHUNKS.split(", ")], [], 0
    lines, number = Lines(batches), lambda field: None if field is None else int(field)
    while fields := lines.header():
        if fields["WARC-Type"] != "continuation":
            origin, digest, read, chunk = fields, hashlib.sha1(), 0, 0
        due, stated = int(origin["Payload-Length"]), origin["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = origin["WARC-Type"] == "revisit"
        for piece in lines.payload(int(fields["Content-Length"])):
            digest.update(piece)
            read += len(piece)
            last = revisit or read == due
            so_far = stated if revisit else base32(digest.digest())
            if last and so_far != stated:
                raise ValueError(f"record {origin['WARC-Record-ID']} does not match its digest")
            rows.append((number(origin.get("Page-ID")), origin["WARC-Type"], number(origin.get("Refers-To-Page-ID")),
                         chunk, last, due if revisit else read, so_far, piece))
            chunk, size = chunk + 1, size + len(piece)
            if size > 4 * SEGMENT:
                yield pd.DataFrame(rows, columns=names, dtype="object")
                rows, size = [], 0
    yield pd.DataFrame(rows, columns=names, dtype="object")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of archives written by ``write_archives``."""
    return spark.read.option("lineSep", BLANK).text(folder).mapInPandas(read_chunks, CHUNKS)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list the records."""
    archives = scratch_dir(spark, "warc") + "/archives"
    write_archives(corpus_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).filter("last") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
