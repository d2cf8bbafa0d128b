"""WARC archives as a Spark data source, and archives of pages that store equal payloads once.

``spark.read.format("warc").load(folder)`` gives one row per record. Each
archive file is a partition. Filters on record type and the other header
columns are pushed into the scan: a record's headers are parsed first, and the
payload of a record that isn't wanted is neither inflated nor decoded. Written
files note each record's compressed length in the gzip extra field ``sl``, so
such records are skipped by a seek; files without it are read through.

Spark plans the scan of a loaded DataFrame once, with the filters of its first
use. Call ``load`` again for a query with other filters.

Files are opened through Arrow's file systems, so folders may be local, HDFS
or object-store addresses.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from rankfolio.scratch import Scratch

#: Columns taken from headers, with the header each comes from.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
           "payload_length": "WARC-Payload-Length"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
FILE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100
_MANIFEST = "_files.json"
_END = b"\r\n\r\n"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def encode(record: dict, written_at: str) -> bytes:
    """One record as a gzip member: the headers, then for a response an HTTP header and the payload."""
    payload = record["payload"]
    block = b"" if payload is None else (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}".encode()
        + _END + payload)
    lines = [f"{header}: {record[column]}" for column, header in HEADERS.items() if record[column] is not None]
    lines += [f"WARC-Date: {written_at}", "Content-Type: application/http; msgtype=response"]
    raw = ("WARC/1.1\r\n" + "\r\n".join(" ".join(x.splitlines()) for x in lines)
           + f"\r\nContent-Length: {len(block)}").encode() + _END + block + _END
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(raw) + deflate.flush()
    size = 24 + len(body) + 8
    head = struct.pack("<4BI2BH2sHII", 31, 139, 8, 4, 0, 0, 255, 12, b"sl", 8, size, len(raw) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Member:
    """One gzip member, inflated only as far as it is asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        head = file.read(24)
        self.size = None
        if len(head) == 24 and head[3] & 4 and head[12:14] == b"sl":
            self.size = struct.unpack("<I", head[16:20])[0]
        file.seek(self.start)
        self.inflate, self.data, self.at_end = zlib.decompressobj(31), bytearray(), not head

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        chunk = self.file.read(4096)
        self.data += self.inflate.decompress(chunk)
        return bool(chunk)

    def close(self, skip: bool) -> None:
        """Go to the next member."""
        if skip and self.size:
            self.file.seek(self.start + self.size)
            return
        while self.more():
            if skip:
                self.data.clear()
        self.file.seek(self.file.tell() - len(self.inflate.unused_data))


class _Plain(_Member):
    """One record of an uncompressed archive."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start, self.data, self.length = file, file.tell(), bytearray(), None
        self.at_end = not file.peek(1)

    def more(self) -> bool:
        if self.length is not None:
            return False
        line = self.file.readline()
        self.data += line
        if line == b"\r\n":
            self.length = int(_headers(self.data).get("content-length", 0))
        return bool(line)

    def close(self, skip: bool) -> None:
        if skip:
            self.file.seek((self.length or 0) + 4, io.SEEK_CUR)
        else:
            self.data += self.file.read((self.length or 0) + 4)


def records(file: io.BufferedReader, wanted: dict[str, set], with_payload: bool = True) -> Iterator[tuple]:
    """Rows of one archive whose header columns have the wanted values."""
    kind = _Member if file.peek(2)[:2] == b"\x1f\x8b" else _Plain
    while not (member := kind(file)).at_end:
        while _END not in member.data and member.more():
            pass
        stop = member.data.find(_END)
        head = bytes(member.data[:stop] if stop >= 0 else member.data)
        found = _headers(head)
        row = [found.get(h.lower()) for h in HEADERS.values()]
        take = all(value in wanted.get(column, (value,)) for column, value in zip(HEADERS, row))
        full = take and with_payload and row[1] != "revisit"
        member.close(skip=not full)
        if take:
            payload = None
            if full:
                begin = len(head) + 4
                end = begin + int(found.get("content-length", 0))
                if member.data.startswith(b"HTTP/", begin):
                    inner = member.data.find(_END, begin, end)
                    begin = end if inner < 0 else inner + 4
                payload = bytes(memoryview(member.data)[begin:end])
            yield (*row, payload)


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[_File]:
        system, folder = _open(self.folder)
        listed = system.get_file_info(f"{folder}/{_MANIFEST}")
        if listed.type == fs.FileType.File:
            with system.open_input_stream(listed.path) as f:
                return [_File(name) for name in json.loads(f.read())]
        return [_File(x.base_name) for x in system.get_file_info(fs.FileSelector(folder))
                if x.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, folder = _open(self.folder)
        names = [*HEADERS, "payload"]
        kinds = [pa.string()] * len(HEADERS) + [pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        with io.BufferedReader(system.open_input_file(f"{folder}/{partition.path}"), 1 << 20) as file:
            rows, size = [], 0
            for row in records(file, self.wanted, self.with_payload):
                rows.append(row)
                size += len(row[-1] or b"") + 300
                if size > 8 << 20:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; the list of files of the tasks that counted is written last."""

    def __init__(self, options: dict):
        self.folder = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        files: list[str] = []
        out, size = None, 0
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                raw = encode(row, now)
                out.write(raw)
                size += len(raw)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written]) -> None:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{_MANIFEST}") as f:
            f.write(json.dumps([name for m in messages if m for name in m.files]).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters pushed into its scan."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A record per page. Of equal payloads of some size, the smallest id holds it and the others refer to it."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("payload"),
                        F.sha2(html, 256).alias("digest"), F.length(html).alias("size"))
    shared = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    def urn(column: str) -> Column:
        return F.format_string("<urn:page:%s>", F.col(column).cast("string"))

    return rows.join(shared, "digest", "left").select(
        F.when(F.col("page_id").isNotNull(), urn("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(revisit, urn("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.col("size").cast("string").alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write every page to WARC archives in the session's shared folder and read them back.

    Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``, one row per page. Sizes and digests of responses are taken
    from the payload as read; those of revisits, which store none, from their
    headers. Null pages are empty payloads. Rows that repeat an id hold or
    refer alike; a null id is kept as null and never referred to unless no
    other row holds the payload. Other columns are ignored.
    """
    spark = pages.sparkSession
    register(spark)
    folder = f"{Scratch(spark).root}/archives"
    page_records(pages).write.format("warc").mode("append").save(folder)

    def number(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).cast(pages.schema["page_id"].dataType)

    full = spark.read.format("warc").load(folder).where("record_type = 'response'").select(
        "record_id", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
    light = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'").select(
        "record_id", F.col("payload_length").cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type", "refers_to")
    return full.unionByName(light).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", number("refers_to").alias("refers_to"))
