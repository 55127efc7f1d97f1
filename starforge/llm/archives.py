"""Web-archive records in ZIP packages: written by Spark tasks, read back by range without extraction.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.cdxj``, one line per record with its place.  The reader parses the central directory, in its
ZIP64 form where sizes need it, finds where each stored member's bytes begin, and fetches single records.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import fresh_dir
from starforge.sources.tables import read_table

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_PACKAGE = 20_000
READ_AHEAD = 4 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder; ``file:/x`` counts as ``file:///x``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


@dataclass
class Member:
    """A stored file inside a package: its name, first byte and length."""

    name: str
    start: int
    size: int


def read_range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file, length: int) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory; compressed members are refused."""
    tail_start = max(0, length - 22 - 0xFFFF - 20)
    tail = read_range(file, tail_start, length - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory")
    entries, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (wide,) = struct.unpack_from("<Q", tail, end - 12)
        entries, size, start = struct.unpack("<QQQ", read_range(file, wide, 56)[32:56])
    directory, at, members = read_range(file, start, size), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, place = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while place + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, place)
            if kind == 1:
                # Only the fields that overflowed are present, in this order.
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, place + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            place += 4 + width
        if method != 0:
            raise ValueError(f"{name} is compressed, so its records cannot be read by range")
        own_name, own_extra = struct.unpack("<HH", read_range(file, header + 26, 4))
        members[name] = Member(name, header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def record_bytes(kind: str, page: dict, payload: bytes) -> bytes:
    """One record: WARC headers, then the HTTP response with its payload, or only its headers for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", "WARC-Date: 2024-01-01T00:00:00Z",
             f"WARC-Target-URI: {' '.join((page['url'] or '').split())}", f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html, payload_bytes, payload_digest, refers_to)`` as packages; returns ``(package, size)``.

    Each task writes its own packages under fresh names, so a repeated task leaves a spare file that no row names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for start in range(0, batch.num_rows, RECORDS_PER_PACKAGE):
                path = f"{root}/{uuid.uuid4().hex}.wacz"
                with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    index, place = io.StringIO(), 0
                    with package.open(DATA, "w", force_zip64=True) as data:
                        for page in batch.slice(start, RECORDS_PER_PACKAGE).to_pylist():
                            kind = "response" if page["refers_to"] is None else "revisit"
                            packed = gzip.compress(record_bytes(kind, page, (page["html"] or "").encode()), 1, mtime=0)
                            data.write(packed)
                            index.write(json.dumps({"id": page["page_id"], "offset": place, "length": len(packed)}) + "\n")
                            place += len(packed)
                    package.writestr(INDEX, index.getvalue())
                yield pa.RecordBatch.from_pydict({"package": [path.removeprefix(root + "/")], "size": [system.get_file_info(path).size]})

    return pages.mapInArrow(run, "package string, size long")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of ``packages (package, size)``: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload_ok.

    ``payload_ok`` tells whether a response's own bytes have the length and digest that its headers state.
    """
    import hashlib

    def rows(system: fs.FileSystem, root: str, name: str, size: int) -> Iterator[dict]:
        with system.open_input_file(f"{root}/{name}") as file:
            members = stored_members(file, size)
            data, index = members[DATA], members[INDEX]
            held, held_at = b"", 0
            for line in read_range(file, index.start, index.size).splitlines():
                place = json.loads(line)
                if place["offset"] + place["length"] > held_at + len(held):
                    held_at = place["offset"]
                    held = read_range(file, data.start + held_at, min(max(READ_AHEAD, place["length"]), data.size - held_at))
                low = place["offset"] - held_at
                headers, http, payload = parse_record(zlib.decompress(held[low:low + place["length"]], 31))
                digest, refers = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers.get("WARC-Refers-To")
                own = headers["WARC-Type"] == "response"
                yield {"page_id": place["id"], "payload_bytes": len(payload) if own else int(http["Content-Length"]),
                       "payload_digest": hashlib.sha1(payload).hexdigest() if own else digest, "record_type": headers["WARC-Type"],
                       "refers_to": int(refers[len("<urn:page:"):-1]) if refers else None, "url": headers.get("WARC-Target-URI"),
                       "payload_ok": not own or (hashlib.sha1(payload).hexdigest() == digest and len(payload) == int(http["Content-Length"]))}

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload_ok", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for package in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(rows(system, root, package["package"], package["size"])), schema=schema)

    return packages.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload_ok boolean")


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with payload size, SHA-1 digest and ``refers_to``: the greatest page_id of an equal, large enough payload.

    A null html is an empty payload.  ``refers_to`` is null for the page that the others refer to, for small payloads
    and for pages without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    held = (pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
            .agg(F.max("page_id").alias("greatest"), F.count("*").alias("uses")).where("uses > 1").drop("uses"))
    refers = F.when(F.col("page_id") < F.col("greatest"), F.col("greatest"))
    return pages.join(held, "payload_digest", "left").withColumn("refers_to", refers).drop("greatest")


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record into packages under ``folder`` and read all records back by range.

    Null, empty and repeated payloads are handled as in ``with_revisits``; a null url becomes an empty one.
    """
    packages = write_packages(with_revisits(pages), folder).checkpoint()
    return read_packages(packages.repartition(max(1, packages.count())), folder)


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived under the session's work folder and read back."""
    return archive_round_trip(read_table(spark, tables_dir, "pages"), fresh_dir(spark, "web_archives"))
