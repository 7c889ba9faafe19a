"""WARC records in ZIP archives, written by Spark tasks and read by byte range without unpacking.

An archive holds two stored members: ``archive/records.warc.gz``, one gzip member per record, and
``indexes/index.cdxj``, one line per record with its place in the first.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.tokens import slices
from tessera.session import work_dir

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its page, payload length included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c for c in url if c >= " "))
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of a WARC record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member of a ZIP archive, from its central or ZIP64 directory.

    Compressed members have no byte ranges of their own and are left out.
    """
    size = source.size()
    tail_at = max(0, size - 65_557 - 20)  # the end record, the longest comment and the ZIP64 locator
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, at = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        zip64 = source.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, at = struct.unpack_from("<QQQ", zip64, 32)
    directory, found, here = source.read_at(length, at), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, plain, name, extra, comment = struct.unpack_from("<LLHHH", directory, here + 20)
        start, = struct.unpack_from("<L", directory, here + 42)
        title = directory[here + 46:here + 46 + name].decode()
        field, stop = here + 46 + name, here + 46 + name + extra
        while field + 4 <= stop:
            kind, held = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # 64-bit values, for those that did not fit above, in this order
                wide = iter(struct.unpack_from(f"<{held // 8}Q", directory, field + 4))
                plain, packed, start = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, start))
            field += 4 + held
        if method == zipfile.ZIP_STORED:
            skipped = struct.unpack_from("<HH", source.read_at(30, start), 26)
            found[title] = start + 30 + sum(skipped), packed
        here = stop + comment
    return found


def read_records(path: str) -> Iterator[bytes]:
    """The records of an archive, each read by its own byte range."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        places = members(source)
        start, _ = places[RECORDS]
        at, length = places[INDEX]
        for line in source.read_at(length, at).splitlines():
            place = json.loads(line)
            yield zlib.decompress(source.read_at(place["length"], start + place["offset"]), wbits=31)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` and return the archives' paths as ``path, records``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is the
    response and the others are revisits of it. A null page is an empty one. Rows without an id are
    revisits if a row with an id has their payload, and responses otherwise; rows that repeat the
    response's id are responses too. A task that is run again writes new files; only the files of the
    run that counted are in the result. ``folder`` must be reachable from all executors.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads that occur again are joined to; the others are responses anyway.
    first = (hashed.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))

    def write(batches):
        source = (row for batch in batches for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns)))
        row = next(source, None)
        while row:
            files, name = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.zip")
            files.create_dir(name.rpartition("/")[0], recursive=True)
            at, index = 0, []
            with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < ARCHIVE_BYTES:
                        page_id, url, body, digest, first_id = row
                        sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
                        revisit = first_id is not None and page_id != first_id
                        packer = zlib.compressobj(level=4, wbits=31)
                        packed = packer.compress(record(page_id, url, body, sha1, first_id, revisit, date)) + packer.flush()
                        member.write(packed)
                        index.append(json.dumps({"url": url, "digest": sha1, "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(source, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.record_batch([pa.array([f"{folder}/{name.rpartition('/')[2]}"]), pa.array([len(index)])], ["path", "records"])

    rows = hashed.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return stored(rows.mapInArrow(write, "path string, records long"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in ``path``, one row each.

    Columns: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``. The
    payload of a revisit is null; its length and digest are those of the page. A damaged payload is an error.
    """
    def number(urn: str | None) -> int | None:
        value = (urn or "None").removeprefix("<urn:page:").removesuffix(">")
        return None if value == "None" else int(value)

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for data in read_records(path):
                    headers, http, payload = parse(data)
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {path}")
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind,
                                 number(headers.get("WARC-Refers-To")), digest, int(http["Content-Length"]),
                                 payload if kind == "response" else None))
                    held += len(payload)
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    # A fixed number of tasks, as adaptive execution would merge the short list of paths into one.
    return (archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary"))


def run_warc_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC records in ZIP archives and return what the archives hold of each."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
