"""Write crawled pages to WARC files and read captures back through a two-level index.

Records are compressed one by one, so that each can be read alone. A page whose
payload another page has too is written as a revisit of the one with the
smallest page_id. The index lists captures by URL key, host labels reversed
("com,example)/path"), in compressed blocks. Behind the blocks, each index file
has a sparse directory with the first key of each; the list of index files with
their first keys is the only part that is held whole. A look-up searches the
three by halving and then reads one block and one record.

The folder must be one that Spark and pyarrow.fs both reach: a shared path, or
an HDFS or object-store address.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import words
from basketlab.session import new_run_dir

BLOCK_CAPTURES = 1000
REVISIT_BYTES = 100
"""Smaller payloads are always written out."""

_LENGTH_AT_END = 8


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the last to the first, then path and query; no fragment.

    Pages of a host and of its subdomains stand together. A URL that can't be
    parsed is its own key, a null one the empty key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").rstrip(".")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        host = ""
    if not host:
        return "".join((url or "").split())
    key = ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return "".join(key.split())


def capture_key(url: str | None, page_id: int | None) -> str:
    """Key of one capture, in order of URL and then page_id; one without page_id comes first."""
    return f"{url_key(url)} {'' if page_id is None else f'{page_id:020d}'}"


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit has the headers of the page without its payload."""
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if refers_to is None else {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """Type, page, payload, its size and digest, and the page referred to, of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": number("WARC-Refers-To"),
    }


@dataclass
class Archive:
    """A written archive: its folder, and the index files with the first key of each, in order."""

    folder: str
    first_keys: list[str]
    index_files: list[str]


def with_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest and refers_to: the smallest page_id with the same payload, or null.

    The payloads are dealt out by digest once; a digest that very many pages
    share is split by Spark's handling of skewed joins.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    large = rows.select("page_id", F.sha2("html", 256).alias("digest")).where(F.octet_length("html") >= REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    rows = rows.withColumn("digest", F.sha2("html", 256)).join(first, "digest", "left")
    return rows.select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write all pages as WARC files with an index below folder, which must be new.

    Each task writes a file of its own name, and only files of finished tasks
    enter the index, so a lost or repeated task leaves at most an unused file. A
    null page is an empty payload. Rows that repeat a page_id are written as often as they come.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for block in words.blocks(batches, "html"):
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in block.columns)):
                data = record(page_id, url, html.encode(), digest, refers_to)
                out.write(data)
                rows.append((capture_key(url, page_id), name, at, len(data)))
                at += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "file", "start", "length"])
        if out:
            out.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at, directory, waiting = f"{uuid.uuid4().hex}.index", None, 0, [], []
        for batch in _then_none(batches):
            waiting += zip(*(c.to_pylist() for c in batch.columns)) if batch else []
            while len(waiting) >= BLOCK_CAPTURES or waiting and not batch:
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                block, waiting = waiting[:BLOCK_CAPTURES], waiting[BLOCK_CAPTURES:]
                data = zlib.compress("\n".join(" ".join(map(str, r)) for r in block).encode())
                out.write(data)
                directory.append((block[0][0], at, len(data)))
                at += len(data)
        if out:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(_LENGTH_AT_END, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], ["key", "file"])

    spark = pages.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with_revisits(pages).mapInArrow(write, "key string, file string, start long, length long").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(index, "key string, file string").write.parquet(f"{folder}/index_files")
    files = sorted(tuple(r) for r in spark.read.schema("key string, file string").parquet(f"{folder}/index_files").collect())
    return Archive(folder, [f[0] for f in files], [f[1] for f in files])


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


class _Reader:
    """Reads captures by key; keeps the last index file's directory and the last block at hand."""

    def __init__(self, archive: Archive):
        self.archive = archive
        self.store, self.root = fs.FileSystem.from_uri(archive.folder)
        self.file, self.directory, self.block_at, self.keys, self.rows, self.open = None, [], None, [], [], {}

    def bytes_of(self, name: str, start: int, length: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.store.open_input_file(f"{self.root}/{name}")
        return self.open[name].read_at(length, start)

    def load(self, file: int, block: int) -> None:
        name = self.archive.index_files[file]
        if file != self.file:
            size = self.store.get_file_info(f"{self.root}/{name}").size
            length = int.from_bytes(self.bytes_of(name, size - _LENGTH_AT_END, _LENGTH_AT_END), "little")
            self.directory = json.loads(zlib.decompress(self.bytes_of(name, size - _LENGTH_AT_END - length, length)))
            self.file, self.block_at = file, None
        if block != self.block_at:
            _, start, length = self.directory[block]
            lines = zlib.decompress(self.bytes_of(name, start, length)).decode().split("\n")
            self.rows = [line.rsplit(" ", 3) for line in lines]
            self.keys, self.block_at = [r[0] for r in self.rows], block

    def captures(self, low: str, high: str) -> Iterator[dict]:
        """All records with a key from low to high, in order."""
        file = max(0, bisect_left(self.archive.first_keys, low) - 1)
        while file < len(self.archive.index_files) and self.archive.first_keys[file] <= high:
            self.load(file, 0 if self.block_at is None or file != self.file else self.block_at)
            block = max(0, bisect_left([d[0] for d in self.directory], low) - 1) if low > self.directory[0][0] else 0
            while block < len(self.directory) and self.directory[block][0] <= high:
                self.load(file, block)
                for _, name, start, length in self.rows[bisect_left(self.keys, low) : bisect_right(self.keys, high)]:
                    yield parse_record(self.bytes_of(name, int(start), int(length)))
                block += 1
            file += 1


def read_captures(spark: SparkSession, archive: Archive, wanted: DataFrame, exact: bool = False) -> DataFrame:
    """Records of the wanted captures: page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to.

    wanted has a column url, and page_id where it asks for single captures; a
    null page_id asks for all captures of the URL or, if exact, for those without
    page_id. Each distinct wish is answered once; a URL that was not captured
    gives no row. The payload of a revisit is null.
    """
    wanted = wanted.select("url", "page_id" if "page_id" in wanted.columns else F.lit(None).cast("long").alias("page_id")).distinct()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([capture_key(u, p) for u, p in pairs], pa.string()), pa.array([capture_key(u, 10**19 if p is None and not exact else p) for u, p in pairs], pa.string())], ["low", "high"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found, size = _Reader(archive), [], 0
        for batch in batches:
            for low, high in zip(*(c.to_pylist() for c in batch.columns)):
                for row in reader.captures(low, high):
                    found.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > words.BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    ordered = wanted.mapInArrow(keys, "low string, high string").distinct().repartitionByRange("low").sortWithinPartitions("low")
    return ordered.mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every capture back through the index and check its payload.

    Size and digest of a response are taken from the payload as read.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archive = write_archive(pages, new_run_dir(spark, "web_archive"))
    read = read_captures(spark, archive, pages.select("url", "page_id"), exact=True)
    present = F.col("payload").isNotNull()
    return read.select(
        "page_id",
        F.when(present, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(present, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
