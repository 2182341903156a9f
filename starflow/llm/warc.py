"""WARC archives compressed with a dictionary, one Zstandard frame per record.

A dictionary trained on a bounded sample of records opens every archive in a skippable frame,
so each archive can be read by itself, and any record by its own frame. Pages whose payload
equals that of an earlier page are written as revisit records that refer to it.

Archives are written by the tasks that hold the pages, under names that no other attempt
uses; only files of finished tasks are listed, so a lost executor leaves no broken archive
in the result.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import materialized, read_table, text_or_empty
from starflow.session import new_work_dir

# The skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
# Pages the dictionary is trained on at most, and characters taken of each.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 8_192
LEVEL = 3
_ID = "urn:page:"

ARCHIVES = "path string, records long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``; too few of them serve as the dictionary themselves."""
    samples = samples or [record_bytes(None, None, b"", None, "")]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def sample_pages(pages: DataFrame) -> list[Row]:
    """At most ``SAMPLE_PAGES`` pages (page_id, url, html), one per id, with the start of their html.

    Ids are chosen first, so that only the chosen pages' texts reach the driver, however many
    partitions there are. Pages without an id are not sampled.
    """
    ids = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    chosen = pages.where(F.col("page_id").isin([r.page_id for r in ids.collect()]))
    start = F.substring(text_or_empty(F.col("html")), 1, SAMPLE_CHARS).alias("html")
    return chosen.groupBy("page_id").agg(F.min(F.struct("url", start)).alias("page")).select("page_id", "page.*").collect()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``: one row per archive with path, records.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the least page_id
    is stored and the others refer to it. NULL html is an empty payload. Pages without an id,
    and rows that repeat the least id, are stored in full. ``folder`` must be one that all
    executors share.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty(F.col("html"))
    digest = F.sha1(payload.cast("binary"))
    dictionary = train_dictionary([record_bytes(r.page_id, r.url, r.html.encode("utf-8", "replace"), None, date) for r in sample_pages(pages)])
    sums = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", digest.alias("sum"))
    first = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        sums.join(first.select("sum", "refers_to"), "sum").where("page_id != refers_to")
        .select(F.col("page_id").alias("later_id"), "sum", "refers_to").distinct()
    )
    later = (F.col("page_id") == F.col("later_id")) & (digest == F.col("sum"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records, out = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, None
        packer = zstd.ZstdCompressor(level=LEVEL, dict_data=zstd.ZstdCompressionDict(dictionary))
        for b in batches:
            for page_id, url, text, refers_to in zip(*(b[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                out.write(packer.compress(record_bytes(page_id, url, (text or "").encode("utf-8", "replace"), refers_to, date)))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [records]})

    return materialized(pages.select("page_id", "url", "html").join(revisits, later, "left").mapInArrow(write, ARCHIVES))


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record of one archive, read as a stream."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary")
        unpacker = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(source.read(size)))
        with unpacker.stream_reader(source, read_across_frames=True) as stream:
            buffer = b""
            while True:
                while (end := buffer.find(b"\r\n\r\n")) < 0:
                    more = stream.read(1 << 20)
                    if not more:
                        return
                    buffer += more
                lines = buffer[:end].decode("utf-8").split("\r\n")
                head = dict(line.split(": ", 1) for line in lines[1:])
                start, stop = end + 4, end + 4 + int(head["Content-Length"])
                parts, held = [buffer], len(buffer)
                while held < stop + 4:
                    parts.append(stream.read(max(1 << 20, stop + 4 - held)))
                    if not parts[-1]:
                        raise ValueError(f"{path} ends within a record")
                    held += len(parts[-1])
                buffer = b"".join(parts)
                yield head, buffer[start:stop]
                buffer = buffer[stop + 4 :]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to") else pa.string()) for n in names])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    def page(value: str | None) -> int | None:
        number = (value or "")[1:-1].removeprefix(_ID)
        return int(number) if number else None

    for b in batches:
        for path in b["path"].to_pylist():
            rows = []
            for head, block in read_records(path):
                http, payload = block.split(b"\r\n\r\n", 1)
                # A revisit has no payload of its own; its headers tell the size and digest.
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                stored = head["WARC-Type"] == "response"
                digest = payload_digest(payload) if stored else head["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), len(payload) if stored else size, digest, head["WARC-Type"], page(head.get("WARC-Refers-To"))))
                if len(rows) == 10_000:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (path): page_id, url, payload_bytes, payload_digest, record_type, refers_to."""
    return archives.select("path").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every crawled page, then list the records that the archives hold."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return read_archives(write_archives(pages, new_work_dir(spark, "archives")))
