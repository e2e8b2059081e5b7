"""Web archives: WARC records in ZIP packages, written and read by range.

A package holds WARC files in ``archive/`` and indexes in ``indexes/``, all stored in the ZIP file without
compression of its own; the files themselves may be gzipped. An index line is a search key, a time and a
JSON object with the ``filename``, ``offset`` and ``length`` of a record. The reader parses the central
directory, with its ZIP64 form, to find where the members lie, and then reads single records at
the places that the indexes name; nothing is extracted.
Packages are reached through ``pyarrow.fs``, so local, HDFS and object-store URIs work.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table
from login_watch.session import run_folder, saved

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGE_BYTES = 256 << 20
SALTS = 16
INVENTORY = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a bare path is local."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, time: str) -> bytes:
    """One WARC record; a revisit names its payload's digest and size but does not repeat it.

    ``time`` is when it was archived, as ``2026-01-31T12:00:00Z``.
    """
    body = b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {time}",
        f"WARC-Target-URI: {''.join((url or '').split()) or 'about:blank'}",
        "Content-Type: text/html",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and body of a WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    return headers, rest[: int(headers["content-length"])]


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(start, size) of the data of each stored member of a ZIP file, also one in ZIP64 form."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or at == 0xFFFFFFFF:
        (end64,) = struct.unpack("<8xQ4x", file.read_at(20, tail_at + end - 20))
        count, length, at = struct.unpack("<32xQQQ", file.read_at(56, end64))
    directory, place, found = file.read_at(length, at), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, start = struct.unpack_from("<10xH8xIIHHH8xI", directory, place)
        name = directory[place + 46 : place + 46 + n_name].decode()
        extra, place = directory[place + 46 + n_name : place + 46 + n_name + n_extra], place + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                start = next(wide) if start == 0xFFFFFFFF else start
            extra = extra[4 + n :]
        if method == 0:
            n_name, n_extra = struct.unpack("<26xHH", file.read_at(30, start))
            found[name] = (start + 30 + n_name + n_extra, plain)
    return found


def _unzipped(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def read_package(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a package, each read by its own range, in the order of its indexes.

    Index lines without a JSON object are headers and are skipped.
    """
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        found = members(file)
        archives = {name.rpartition("/")[2]: at for name, (at, _) in found.items() if name.startswith("archive/")}
        indexes = [(at, size) for name, (at, size) in sorted(found.items()) if name.startswith("indexes/")]
        for at, size in indexes:
            for line in _unzipped(file.read_at(size, at)).splitlines():
                entry = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
                if "offset" in entry:
                    data = archives[entry["filename"].rpartition("/")[2]] + int(entry["offset"])
                    yield parse_record(_unzipped(file.read_at(int(entry["length"]), data)))


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to, revisit) to new packages in ``folder``.

    Returns the URIs (``package``) of the packages that completed; files of tasks that failed and
    ran again are not among them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row:
            uri = f"{folder}/{uuid.uuid4().hex}.zip"
            store, path = open_store(uri)
            store.create_dir(path.rsplit("/", 1)[0], recursive=True)
            index, at, now = [], 0, dt.datetime.now(dt.timezone.utc)
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row and at < package_bytes:
                        payload = (row["html"] or "").encode()
                        item = record(row["page_id"], row["url"], payload, row["refers_to"], row["revisit"], f"{now:%Y-%m-%dT%H:%M:%SZ}")
                        item = gzip.compress(item, 6)
                        data.write(item)
                        place = {"url": row["url"], "filename": DATA.rpartition("/")[2], "offset": at, "length": len(item)}
                        index.append(f"{row['page_id']} {now:%Y%m%d%H%M%S} {json.dumps(place)}")
                        at += len(item)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index) + "\n")
            yield pa.RecordBatch.from_arrays([pa.array([uri])], ["package"])

    return saved(pages.select("page_id", "url", "html", "refers_to", "revisit").mapInArrow(write, "package string"), "packages")


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``revisit`` and ``refers_to``: of equal payloads, the page with the largest
    page_id is kept as response and the others refer to it. A null page_id refers to the largest.

    The copies of one payload, such as an error page, are dealt over SALTS partitions.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).alias("salt"),
    )
    largest = pages.groupBy("sha1").agg(F.max("page_id").alias("response"))
    largest = largest.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    return pages.join(largest, ["sha1", "salt"]).select(
        "page_id", "url", "html", F.when(revisit, F.col("response")).alias("refers_to"), revisit.alias("revisit")
    )


def inventory(packages: DataFrame) -> DataFrame:
    """Page, payload size, digest and type of every record in ``packages`` (package).

    Responses are measured on the payload that was read; revisits state the full payload's size
    and digest in their headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(name: str | None) -> int | None:
            digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = []
                for headers, body in read_package(uri):
                    revisit = headers["warc-type"] == "revisit"
                    size = int(headers["x-payload-length"]) if revisit else len(body)
                    sha1 = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(body)
                    rows.append((number(headers["warc-record-id"]), size, sha1, headers["warc-type"], number(headers.get("warc-refers-to"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return packages.repartition(max(1, packages.count()), "package").mapInArrow(read, INVENTORY)


def run_archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the archives' records."""
    return inventory(write_packages(with_revisits(table(spark, root, "pages")), run_folder(spark, "warc")))
