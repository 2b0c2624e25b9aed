"""Archive pages as WARC files with one Zstandard dictionary each, and read them back.

A file starts with a skippable frame that holds its dictionary, built from the
file's own first records.  Each record follows as a frame of its own, so any one
can be read by itself.  A page whose payload is already archived becomes a short
``revisit`` record that names the response record.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, shared_uri, stored, utf8

MIN_REVISIT_BYTES = 100  # smaller payloads are always written out
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # of a file's first records, for its dictionary
DICTIONARY_FRAME = 0x184D2A5D
COMPRESSION_LEVEL = 3
READ_BYTES = 64 << 10
ARCHIVED_AT = "2000-01-01T00:00:00Z"

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, archived_at: str) -> bytes:
    """One WARC record around an HTTP response; a revisit has the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {archived_at}",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or the records' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _writer(folder: str, archived_at: str):
    """Write each partition as one file under a name of its own.

    A task that runs again writes another file; only files that a finished task
    has reported are read, so a lost executor leaves no half or double archive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    yield _record(page_id.as_py(), url.as_py() or "", payload.as_py(), digest.as_py(), refers_to.as_py(),
                                  archived_at)

        rest, sample, size = records(), [], 0
        for record in rest:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = _dictionary(sample)
        packer = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, base = fs.FileSystem.from_uri(folder)
        name, count = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for record in chain(sample, rest):
                out.write(packer.compress(record))
                count += 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [count]})

    return run


def archive_pages(pages: DataFrame, folder: str, archived_at: str = ARCHIVED_AT) -> DataFrame:
    """Write all pages as WARC files under ``folder``; returns each ``file`` and its number of ``records``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null html is an empty payload and a null url an empty address.  Of pages
    with equal payloads of at least 100 bytes the one with the smallest id is
    written out and the others refer to it, those without an id too; a row given
    twice is written out twice.  ``folder`` is a URI that all executors can write to.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         utf8(F.col("html")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first_id")).filter("n > 1")
             .select(F.col("digest").alias("same"), "first_id"))
    # Ids and digests are matched first; the payloads move once, by page.
    repeats = (pages.select("page_id", "digest").join(first, F.col("digest") == F.col("same"))
               .filter("page_id > first_id or (page_id is null and first_id is not null)").select(F.col("page_id").alias("again"), "first_id", "same").distinct())
    rows = pages.join(repeats, F.col("page_id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same")), "left")
    return stored(rows.select("page_id", "url", "payload", "digest", F.col("first_id").alias("refers_to"))
                  .mapInArrow(_writer(folder, archived_at), "file string, records long"), "archived")


def _frames(file: BinaryIO, dictionary: zstandard.ZstdCompressionDict) -> Iterator[bytes]:
    """The content of each frame, read a little at a time."""
    unpacker, rest = zstandard.ZstdDecompressor(dict_data=dictionary), file.read(READ_BYTES)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(READ_BYTES)):
                raise ValueError("the file ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)
        rest = rest or file.read(READ_BYTES)


def records_of(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record of an archive file: WARC headers, HTTP headers and payload."""

    def headers(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    frame, size = struct.unpack("<II", file.read(8))
    if frame != DICTIONARY_FRAME:
        raise ValueError("the file doesn't start with a dictionary frame")
    for record in _frames(file, zstandard.ZstdCompressionDict(file.read(size))):
        warc, _, rest = record.partition(b"\r\n\r\n")
        warc = headers(warc)
        http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        yield warc, headers(http), payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(urn: str) -> int | None:
        return int(urn[10:-1]) if urn[10:-1] else None

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for path in (path for batch in batches for path in batch.column(0).to_pylist()):
        store, name = fs.FileSystem.from_uri(path)
        rows = []
        with store.open_input_stream(name, compression=None) as file:
            for warc, http, payload in records_of(file):
                size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
                if warc["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"a payload in {path} isn't the one archived")
                refers_to = warc.get("WARC-Refers-To")
                rows.append((number(warc["WARC-Record-ID"]), size, digest, warc["WARC-Type"], refers_to and number(refers_to)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_archives(files: DataFrame) -> DataFrame:
    """Per record of the archive ``file``s: page, payload size and digest, record type and response page.

    Every response's payload is compared with its digest.  Files are read in
    parallel, a task each.
    """
    return files.select("file").repartition(max(files.count(), 1)).mapInArrow(_read, _READ)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and report what the archives hold."""
    return read_archives(archive_pages(read_table(spark, folder, "pages"), shared_uri(spark, "warc")))
