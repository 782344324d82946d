"""Web archives in which each payload is stored once.

Pages with equal payloads are found by digest: only headers are grouped. The
page with the largest id becomes the response, and the others are written as
revisit records that refer to it and leave the payload out. Archives are WARC
1.1 files in which each record is a gzip member of its own, so that a reader can
start at any record. Spark writes each archive as a single row of text that holds
its bytes, so archives can go to any store that Spark can write to, and a task that
is repeated leaves nothing behind.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import is_remote

from tallyspark.session import scratch_path
from tallyspark.sources.parquet import hadoop_path

_END = b"\r\n\r\n"
#: What ends an archive: an empty gzip member.
_LAST_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def resolve_revisits(
    pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least_bytes: int = 1000
) -> DataFrame:
    """``(page, digest, bytes, refers_to)`` with the whole row as ``page``.

    ``refers_to`` is the largest id among pages with the same payload, or null
    for that page itself and for payloads under ``least_bytes``. A null payload
    is empty. Pages without an id refer to others but are never referred to.

    The repeated digests are written to the shared scratch folder first. If they
    are few, Spark sends them to the pages, and no payload is shuffled.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    headers = pages.select(F.struct("*").alias("page"), F.col(id_col).alias("id"), payload.alias("payload")).select(
        "page", "id", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").cast("long").alias("bytes")
    )
    path = scratch_path(pages.sparkSession, "repeated-digests")
    (
        headers.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
        .write.parquet(path)
    )
    originals = pages.sparkSession.read.parquet(path)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    return headers.join(originals, "digest", "left").select("page", "digest", "bytes", refers_to.alias("refers_to"))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _pack(archive_bytes: int):
    """Turns records into archives of about ``archive_bytes``, each a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for batch in batches:
            for record in batch.column("record"):
                archive += gzip.compress(record.as_py() + _END, 6, mtime=0)
                if len(archive) >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [bytes(archive)]})
                    archive.clear()
        if archive:
            yield pa.RecordBatch.from_pydict({"archive": [bytes(archive)]})

    return pack


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files that Spark wrote to ``path`` the usual ending of archives."""
    if is_remote():
        return  # without access to the file system, they keep the ending .txt
    fs, folder = hadoop_path(spark, path)
    for file in fs.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            fs.rename(file.getPath(), hadoop_path(spark, f"{path}/{name.removesuffix('.txt')}.warc.gz")[1])


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 1000,
    date: str | None = None,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record per row of ``pages`` to new archives in the folder ``path``.

    ``date`` is the records' ISO date in UTC, now by default. White space in a
    url would break its header and is left out. Rows that share an id each get a
    record with that id. An archive is closed once it has ``archive_bytes``, so one
    with a very long page is as much larger; a task holds one archive at a time.
    """
    page = F.col("page")
    payload = F.coalesce(page[payload_col].cast("string"), F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n")
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_urn(page[id_col]), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.lit(date) if date else now),
        _header("WARC-Target-URI", F.regexp_replace(page[url_col], r"\s", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        resolve_revisits(pages, id_col, payload_col, least_bytes)
        .withColumn("block", block)
        .select(record.cast("binary").alias("record"))
        .mapInArrow(_pack(archive_bytes), "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", _LAST_MEMBER)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )
    _name_archives(pages.sparkSession, path)


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(archive: bytes) -> Iterator[dict]:
    """The records of one compressed archive, read one at a time."""
    with gzip.open(io.BytesIO(archive)) as file:
        while file.readline():
            warc = _headers(file)
            block = io.BytesIO(file.read(int(warc["content-length"])))
            file.read(len(_END))
            block.readline()
            http = _headers(block)
            revisit = warc["warc-type"] == "revisit"
            yield {
                "record_id": warc["warc-record-id"],
                "record_type": warc["warc-type"],
                "target_uri": warc.get("warc-target-uri"),
                "refers_to": warc.get("warc-refers-to"),
                "payload_digest": warc["warc-payload-digest"],
                "payload_bytes": int(http["content-length"]),
                "payload": None if revisit else block.read(),
            }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in the folder ``path``.

    ``payload`` is null for revisit records. ``payload_bytes`` and
    ``payload_digest`` describe the full payload of either kind.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in records(archive.as_py()):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    kinds = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, kinds)
