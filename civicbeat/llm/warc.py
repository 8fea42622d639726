"""Web archives (WARC): written as one gzip member per record, read back member by member."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat.session import new_work_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE = 256 << 20  # compressed bytes after which a new archive begins
CHUNK = 4 << 20  # compressed bytes of records that are written at once
STEP = 1 << 16  # compressed bytes that the reader inflates at once
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary, problem string")


def with_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` with ``digest`` and ``refers_to``: the smallest id with the same payload, null for that page itself.

    Only payloads of ``min_bytes`` or more are matched.  Digests and ids are
    matched on their own, before pages join them by id, so a payload that
    very many pages share moves no text into one task.  A null page has an
    empty payload.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256))
    ids = hashed.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    shared = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("__last")).where(
        "refers_to < __last").drop("__last")
    again = ids.join(shared, "digest").where("page_id > refers_to").distinct()
    return hashed.join(again.hint("shuffle_hash"), ["page_id", "digest"], "left")


def record(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, compressed.  A revisit holds only the HTTP headers and names the record that has the payload."""
    payload = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "")
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write archives with a record for each page to the new folder ``path``, on any storage Spark can write.

    Spark's text writer puts a separator after every value.  Values are runs
    of whole gzip members here and the separator is an empty member, so each
    file is a valid archive.  A task begins a new archive after ``ARCHIVE``
    bytes or little more, since readers take in an archive whole.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[bytes] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                members.append(record(*(x.as_py() for x in row), date))
                size += len(members[-1])
                if size >= CHUNK:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["value"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["value"])

    packed = with_revisits(pages).select("page_id", "url", "html", "digest", "refers_to").mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "maxRecordsPerFile", max(ARCHIVE // CHUNK, 1)).option(
        "lineSep", gzip.compress(b"", mtime=0).decode("latin-1")).text(path)


def members(data: memoryview) -> Iterator[tuple[bytes, str | None]]:
    """The inflated gzip members of an archive in order; the second value names what is wrong with one."""
    at = 0
    while at < len(data):
        inflate, parts = zlib.decompressobj(31), []
        try:
            while not inflate.eof and at < len(data):
                parts.append(inflate.decompress(data[at:at + STEP]))
                at = min(at + STEP, len(data)) - len(inflate.unused_data)
        except zlib.error as error:
            yield b"".join(parts), f"not gzip: {error}"
            return
        yield b"".join(parts), None if inflate.eof else "cut off"


def parse(raw: bytes, problem: str | None, with_payload: bool) -> tuple:
    """One row of ``RECORDS``.  The block is framed by its stated length and must match its digests."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    length = int(fields["content-length"]) if re.fullmatch(r"\d+", fields.get("content-length", "")) else -1
    block = rest[:max(length, 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha256:"), fields.get("warc-type")
    if problem is None and (not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n"):
        problem = "bad frame"
    elif problem is None and fields.get("warc-block-digest") != f"sha256:{hashlib.sha256(block).hexdigest()}":
        problem = "block digest differs"
    elif problem is None and kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        problem = "payload digest differs"
    page, refers = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    return (page and int(page[1]), fields.get("warc-target-uri"), kind, refers and int(refers[1]),
            int(stated[1]) if stated else len(payload), digest or None, payload if with_payload and kind == "response" else None, problem)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in the folder ``path``, in the columns of ``RECORDS``.

    A damaged record comes with its ``problem``; after damage to the
    compression itself the rest of that file cannot be read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for raw, problem in members(memoryview(content.as_buffer())):
                    if raw or problem:
                        rows.append(parse(raw, problem, with_payload))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to new archives in the shared folder, read them back, and return what each record says."""
    folder = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder, with_payload=False).drop("payload")
