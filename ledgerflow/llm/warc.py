"""WARC archives: one compressed member per record, and a reader that recovers from damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import record_batch
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_table

MEMBER = b"\x1f\x8b\x08"                # how a gzip member starts
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(re.escape(MEMBER) + b"|" + VERSION.pattern)
END = b"\r\n\r\n"
PART = (1 << 24) - 1                    # most bytes of one member
FED = 1 << 16                           # bytes given to the decompressor at once
SENT_BYTES = 16 << 20                   # bytes held before rows leave a task
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record of an archive: its header fields and its block."""

    fields: dict[str, str]
    block: bytes


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(fields: dict[str, object], block: bytes) -> bytes:
    """The bytes of one record; fields without a value are left out, line breaks in values become spaces."""
    fields = fields | {"WARC-Block-Digest": "sha1:" + base32_sha1(block), "Content-Length": len(block)}
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block + END


def members(data: bytes) -> bytes:
    """``data`` as gzip members of less than 16 MiB each, so that each ends in a zero byte of its length field."""
    return b"".join(gzip_member(data[at:at + PART]) for at in range(0, len(data), PART))


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def inflated(data: bytes, at: int) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``at``; if it is broken, what comes before the fault, and None."""
    view, content, reader = memoryview(data), bytearray(), zlib.decompressobj(31)
    while not reader.eof and at < len(data):
        before, fed = reader.copy(), view[at:at + FED]
        try:
            content += reader.decompress(fed)
        except zlib.error:
            with suppress(zlib.error):          # a failed call returns nothing, so feed its bytes one by one
                for i in range(len(fed)):
                    content += before.decompress(fed[i:i + 1])
            return bytes(content), None
        at += len(fed)
    return bytes(content), at - len(reader.unused_data) if reader.eof else None


def header(data: bytes, at: int = 0) -> tuple[dict[str, str], int, int] | None:
    """Fields, start and end of the block of the record at ``at``; None if no sound header is there."""
    stop = data.find(END, at)
    if stop < 0 or not VERSION.match(data, at):
        return None
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("Content-Length", "")
    return (fields, stop + len(END), stop + len(END) + int(length)) if length.isdecimal() else None


def sound_record(data: bytes, at: int) -> tuple[int, Record] | None:
    """End and content of the record at ``at``, if it ends where its length says and matches its digest."""
    found = header(data, at)
    if found:
        fields, start, stop = found
        block = data[start:stop]
        if data.startswith(END, stop) and fields.get("WARC-Block-Digest") in (None, "sha1:" + base32_sha1(block)):
            return stop + len(END), Record(fields, block)
    return None


def sound_records(data: bytes) -> Iterator[Record | None]:
    """Each record that passes its checks, and None for each stretch between them.

    After a failed check the search goes on at the next version line.
    """
    at, sound = 0, True
    while at < len(data):
        if found := sound_record(data, at):
            at, sound = found[0], True
            yield found[1]
            continue
        if sound:
            yield None
        later = VERSION.search(data, at + 1)
        at, sound = later.start() if later else len(data), False


def stretches(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """``(start, end, record)`` of each record of an archive; record None for damaged bytes.

    After damage the search goes on at the next gzip member or version line, whichever comes first. The records
    before the fault of a broken member count, though its bytes are damaged.
    """
    at, begun, held = 0, 0, b""
    rescued: set[str] = set()       # from broken members; the search may meet those stored uncompressed again
    while at < len(data):
        if data.startswith(MEMBER, at):
            content, end = inflated(data, at)
            begun, held = begun if held else at, held + content
            if end is not None:
                at, head = end, header(held)
                if not head or head[2] + len(END) <= len(held):         # else the record goes on in the next member
                    yield from ((begun, at, found) for found in sound_records(held))
                    held = b""
                continue
            for found in filter(None, sound_records(held)):
                rescued.add(repr(found.fields))
                yield begun, at, found
            held = b""
        else:
            yield from ((begun, at, found) for found in sound_records(held))
            begun, held = at, b""
            if plain := sound_record(data, at):
                at = plain[0]
                if repr(plain[1].fields) not in rescued:
                    yield begun, at, plain[1]
                continue
        later = START.search(data, at + 1)
        at = later.start() if later else len(data)
        yield begun, at, None
    yield from ((begun, at, found) for found in sound_records(held))


def read_archive(data: bytes) -> Iterator[Record | tuple[int, int]]:
    """The sound records of an archive, compressed or not, and each damaged range ``(start, end)`` of its bytes."""
    gap = None
    for start, end, found in stretches(data):
        if found is None:
            gap = (gap[0] if gap else start, end)
            continue
        if gap:
            yield gap
            gap = None
        yield found
    if gap:
        yield gap


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, fetched: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` to archives under ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the smallest ``page_id`` becomes a
    response, the others revisits that name it and hold the HTTP header alone; rows repeating that ``page_id``
    are responses too. A null ``html`` is an empty payload; a null ``url`` or ``page_id`` leaves its field out.
    ``fetched`` dates the records, as the table holds no fetch time.

    Spark's text writer stores the members, so archives can lie wherever Spark writes. It ends each row with a
    separator: a zero byte, which is how every member ends.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    revisit = (F.octet_length("payload") >= least_bytes) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(firsts, "sha1").select("page_id", "url", "payload", F.when(revisit, F.col("first")).alias("refers_to"))

    def packed(batches):
        urn = lambda i: None if i is None else f"<urn:page:{i}>"
        out, held = [], 0
        for batch in batches:
            for page_id, url, data, first in zip(*(column.to_pylist() for column in batch.columns)):
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}"
                        "\r\n\r\n").encode()
                out.append((members(record({
                    "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": urn(page_id),
                    "WARC-Date": fetched, "WARC-Target-URI": url, "WARC-Refers-To": urn(first),
                    "WARC-Profile": None if first is None else PROFILE,
                    "WARC-Payload-Digest": "sha1:" + base32_sha1(data),
                    "Content-Type": "application/http; msgtype=response"}, http + (data if first is None else b"")))[:-1],))
                held += len(out[-1][0])
                if held > SENT_BYTES:
                    yield record_batch(out, {"member": pa.binary()})
                    out, held = [], 0
        yield record_batch(out, {"member": pa.binary()})

    (rows.mapInArrow(packed, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, and every damaged range of bytes.

    Records: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` (null for revisits).
    Damage: ``record_type`` is ``damaged`` and ``archive, gap_start, gap_end`` name the bytes that were skipped.
    """
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
             "archive": pa.string(), "gap_start": pa.int64(), "gap_end": pa.int64()}

    def page(urn: str | None) -> int | None:
        return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def row(found: Record | tuple[int, int], archive: str) -> tuple:
        if not isinstance(found, Record):
            return (None, None, "damaged", None, None, None, None, archive, *found)
        fields, (http, _, payload) = found.fields, found.block.partition(END)
        size = re.search(rb"Content-Length: (\d+)", http)
        return (page(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                page(fields.get("WARC-Refers-To")), int(size[1]) if size else len(payload),
                fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                payload if fields["WARC-Type"] == "response" else None, archive, None, None)

    def unpacked(batches):
        for batch in batches:
            for archive, data in zip(batch["path"].to_pylist(), batch["content"]):
                out, held = [], 0
                for found in read_archive(data.as_py()):
                    out.append(row(found, archive))
                    held += len(out[-1][6] or b"")
                    if held > SENT_BYTES:
                        yield record_batch(out, types)
                        out, held = [], 0
                yield record_batch(out, types)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(unpacked, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                                  "payload_digest string, payload binary, archive string, gap_start bigint, gap_end bigint"))


def archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page and list the records read back."""
    path = work_dir(spark, "archives")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    return (read_pages(spark, path).where("record_type <> 'damaged'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
