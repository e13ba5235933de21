"""Web archives packed in ZIP files: write pages as WARC records, and read records back by range.

Each archive is a ZIP file with two stored (not deflated) members: ``archive/data.warc.gz``, whose records
are gzip members of their own, and ``indexes/index.cdxj``, one JSON line per record with its offset and
length. A reader finds both members through the central directory, ZIP64 fields included, and then reads
single records from the middle of the file, without unpacking anything else.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.common import stored
from lakeforge.session import work_path
from lakeforge.sources.tables import read_table

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000
#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Index lines that one reading task gets at a time.
READ_BYTES = 64 << 20
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (file, s3, gs, hdfs) or of a plain path."""
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def on_spark_store(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of Spark's default file system, if it names none and that isn't the local one."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:"
    return folder if ":" in folder.split("/")[0] or default.startswith("file:") else default.rstrip("/") + folder


def warc_record(page_id: int, url: str, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record. A revisit keeps the HTTP head, with the full length, and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    parts = "\r\n".join(head).encode() + b"\r\n\r\n" + http, payload, b"\r\n\r\n"
    return b"".join(packer.compress(p) for p in parts) + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields (names in lower case) and payload of one gzipped record."""
    data = zlib.decompress(data, 31)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = lambda lines: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    warc = fields(head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows (page_id, url, payload binary, sha1 binary, refers_to) to ZIP archives under ``folder``,
    which must be a store that every executor reaches. Returns one row per archive: path, records, bytes.

    Each task writes files of its own under fresh names. Only archives of tasks that finished are listed, so
    files left by lost or repeated tasks are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for part in range(0, batch.num_rows, 64) for r in batch.slice(part, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, at = open_store(path)
            store.create_dir(at.rpartition("/")[0], recursive=True)
            index, end = [], 0
            with store.open_output_stream(at) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and end < ARCHIVE_BYTES:
                        record = warc_record(row["page_id"], row["url"] or "", row["payload"], row["sha1"], row["refers_to"], date)
                        member.write(record)
                        index.append(json.dumps({"page": row["page_id"], "offset": end, "length": len(record)}))
                        end += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)], "bytes": [end]})

    return stored(pages.mapInArrow(write, "path string, records bigint, bytes bigint"), "archives")


def zip_members(source) -> dict[str, tuple[int, int]]:
    """Name to (start, size) of the stored members of a ZIP file, from its central directory.

    ``source`` is an open random-access file. Deflated members can't be read by range and are left out.
    """
    size = source.size()
    read = lambda at, n: bytes(source.read_at(n, at))
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        _, _, at, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        count, length, start = struct.unpack_from("<QQQ", read(at, 56), 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # sizes and offset that need 64 bits, in this order, where the 32-bit field is full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            own = struct.unpack("<HH", read(header + 26, 4))
            members[name] = header + 30 + sum(own), full
        at += 46 + name_n + extra_n + note_n
    return members


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``archives`` (path, bytes): page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (hex SHA-1) of the full payload, and ``payload`` (null for revisits).

    First each archive's directory and index are read, then the records by range, dealt out in pieces of
    bounded size, so that a large archive is read by many tasks.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, at = open_store(path)
            with store.open_input_file(at) as source:
                members = zip_members(source)
                start, size = members[INDEX_MEMBER]
                base = members[WARC_MEMBER][0]
                lines = [json.loads(x) for x in bytes(source.read_at(size, start)).splitlines()]
            for i in range(0, len(lines), 10_000):
                part = lines[i:i + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(part), "start": [base + x["offset"] for x in part],
                    "length": [x["length"] for x in part]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = []
                for x in batch.slice(first, 64).to_pylist():
                    if x["path"] != opened:
                        if source:
                            source.close()
                        store, at = open_store(x["path"])
                        opened, source = x["path"], store.open_input_file(at)
                    rows.append(_record_row(bytes(source.read_at(x["length"], x["start"]))))
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
        if source:
            source.close()

    found = archives.select("path").mapInArrow(locate, "path string, start bigint, length bigint")
    piece = F.floor(F.col("start") / READ_BYTES)
    # The index is small next to the records, so Spark can't tell from it how many tasks the reading takes.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // READ_BYTES)
    return found.repartition(tasks, "path", piece).sortWithinPartitions("path", "start").mapInArrow(
        fetch, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
               "payload_digest string, payload binary")


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _record_row(data: bytes) -> dict:
    warc, http, payload = parse_record(data)
    page = lambda name: int(warc[name].rstrip(">").rpartition(":")[2]) if name in warc else None
    stated = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    response = warc["warc-type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"record {warc['warc-record-id']} does not match its payload digest")
    return {"page_id": page("warc-record-id"), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": int(http["content-length"]),
            "payload_digest": stated, "payload": payload if response else None}


def pages_to_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archive web pages, storing equal payloads of at least ``revisit_bytes`` once.

    Of equal payloads, the page with the largest id is stored and the others refer to it. A null page is
    empty. Rows without an id can't be referred to and are left out. Other columns play no part.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    large = F.length("payload") >= revisit_bytes
    repeated = (rows.where(large).groupBy("sha1").agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest"))
                .where("newest > oldest").drop("oldest"))
    return write_archives(rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(large & (F.col("newest") > F.col("page_id")), F.col("newest")).alias("refers_to")),
        on_spark_store(pages.sparkSession, folder))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    folder = work_path(spark, "warc")
    return read_archives(pages_to_archives(read_table(spark, root, "pages"), folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
