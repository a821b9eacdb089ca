"""Web archives: WARC records in Zstandard frames, written and read as Spark jobs.

An archive begins with a skippable frame that holds the compression dictionary; each record
follows as a frame of its own. Pages with equal payloads are stored once: the page with the
smallest id is a ``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invigil.llm.stored import stored
from invigil.session import fresh_work_path
from invigil.sources.tables import read_table

#: Compressed bytes after which a writer begins a new archive.
ARCHIVE_BYTES = 64 << 20
#: Size of a dictionary, and how much of an archive's beginning it is trained on.
DICTIONARY_BYTES, TRAINING_BYTES = 32 << 10, 2 << 20

_SKIPPABLE = 0x184D2A5D  # magic number of the frame that holds a dictionary
_READ_BYTES = 32 << 10
_FIELDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


class ArchiveError(ValueError):
    """A record or frame that breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: Iterable[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Frames of one or more archives, each with whether it begins a new one."""
    records, size, writer = iter(records), 0, None
    while True:
        first, held = [], 0
        if writer is None or size > ARCHIVE_BYTES:
            for r in records:
                first.append(r)
                held += len(r)
                if held > TRAINING_BYTES:
                    break
            if not first:
                return
            try:
                known = zstandard.train_dictionary(DICTIONARY_BYTES, first).as_bytes()
            except zstandard.ZstdError:  # too little text to learn from: its beginning serves as it is
                known = b"".join(first)[:DICTIONARY_BYTES]
            writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(known), write_content_size=True)
            size = len(known) + 8
            yield struct.pack("<II", _SKIPPABLE, len(known)) + known, True
        else:
            r = next(records, None)
            if r is None:
                return
            first = [r]
        for r in first:
            frame = writer.compress(r)
            size += len(frame)
            yield frame, False


def read_frames(data: bytes) -> Iterator[bytes]:
    """Contents of the frames after the dictionary, one at a time."""
    view, at, known = memoryview(data), 0, None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == _SKIPPABLE:
        at = 8 + struct.unpack_from("<I", view, 4)[0]
        if at > len(view):
            raise ArchiveError("the dictionary is cut off")
        known = bytes(view[8:at])
        if known[:4] == zstandard.FRAME_HEADER:  # a dictionary may itself be compressed
            known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
        known = zstandard.ZstdCompressionDict(known)
    reader = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
    while at < len(view):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ArchiveError("a frame is cut off")
            chunk = view[at:at + _READ_BYTES]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(text: bytes, first: bytes) -> dict[str, str]:
    lines = text.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ArchiveError(f"a header begins with {lines[0][:20]!r}, not {first!r}")
    pairs = [line.decode().partition(":") for line in lines[1:]]
    if any(not colon for _, colon, _ in pairs):
        raise ArchiveError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Fields of a record, after checking its headers, its lengths and its payload's digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not gap or missing:
        raise ArchiveError(f"headers are missing: {sorted(missing)}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError("the record's length is wrong")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size, kind = int(_headers(http, b"HTTP/")["content-length"]), fields["warc-type"]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ArchiveError("the payload is not what its headers say")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {"page_id": number("warc-record-id"), "record_type": kind, "refers_to": number("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if kind == "response" else None}


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``first_id``: the smallest page id with an equal payload.

    Null payloads count as empty. First ids are counted before anything moves, then joined; a
    payload that very many pages share is a hot key that adaptive execution splits.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html"))
    digest = F.sha2("html", 256)
    shared = (pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select("digest", "first_id"))
    return pages.withColumn("digest", digest).join(stored(shared, "shared-payloads"), "digest", "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write ``pages`` to archives in a new ``folder`` that driver and executors share.

    Each task writes under a temporary name and renames at the end, so a task that runs again
    replaces its own archives only. Without page id a page is always a response.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()

        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first_id"))):
                    yield record(page_id, url, html.encode(), first, None not in (first, page_id) and first != page_id, stamp)

        out, name, done = None, "", []
        store.create_dir(root, recursive=True)
        for frame, new in archive(records()):
            if new:
                if out:
                    out.close()
                name = f"{root}/pages-{task.partitionId():06d}-{len(done):04d}.warc.zst"
                done.append(name)
                out = store.open_output_stream(f"{name}.{task.taskAttemptId()}")
            out.write(frame)
        if out:
            out.close()
        for name in done:
            store.move(f"{name}.{task.taskAttemptId()}", name)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    mark_revisits(pages).mapInArrow(write, "archive string").write.format("noop").mode("overwrite").save()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``folder``; a damaged archive fails the job."""
    names = [f.split(" ")[0] for f in _FIELDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split(" ")[1]])
                            for n, f in zip(names, _FIELDS.split(", "))])
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for data in read_frames(content.as_py()):
                    rows.append(parse_record(data) if payloads else parse_record(data) | {"payload": None})
                    held += len(data)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, _FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = fresh_work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    rows = read_archives(spark, folder, payloads=False)
    return rows.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
