"""Web archives in Zstandard-compressed WARC files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; then every
record is a frame of its own, so a record can be read without those before
it.  Archives travel as rows (path, content), the shape in which Spark's
`binaryFile` source delivers files, so the reader takes either.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.store import stored
from casewright.sources.tables import read_table

#: Magic numbers of the dictionary's skippable frame and of a compressed frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
ARCHIVE_BYTES, CHUNK = 8_000_000, 16_384
DICTIONARY_BYTES, DICTIONARY_PAGES = 32_768, 300
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the reply's headers alone."""
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = reply if refers_to else reply + payload
    target = "".join((url or "").split()) or _urn(page_id)[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
             f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes, first: str) -> tuple[dict[str, str], int]:
    """The named fields after a first line that starts with `first`, and where they end."""
    end = data.find(b"\r\n\r\n")
    lines = data[:max(end, 0)].decode("utf-8").split("\r\n")
    if end < 0 or not lines[0].startswith(first):
        raise ValueError(f"no {first} headers at the start of a record")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}, end + 4


def parse_record(data: bytes) -> dict:
    """Read one response or revisit record; wrong headers, lengths or digests raise ValueError."""
    fields, at = _headers(data, "WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"a record lacks {sorted(missing)}")
    length = int(fields["content-length"])
    if len(data) != at + length + 4 or data[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    reply, start = _headers(data[at:at + length], "HTTP/")
    payload, size = data[at + start:at + length], int(reply["content-length"])
    named = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or digest(payload) != named):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    refers_to = fields.get("warc-refers-to")
    return {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": named, "record_type": fields["warc-type"],
            "refers_to": _page(refers_to) if refers_to else None, "payload": payload}


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive; each must be a whole frame."""
    view, at, dictionary = memoryview(content), 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", content, 4)[0]
        raw, at = content[8:8 + size], 8 + size
        if raw[:4] == struct.pack("<I", ZSTD_FRAME):
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            chunk = view[at:at + CHUNK]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the first pages; empty if there are too few to train on."""
    sample = [r.html.encode() for r in pages.select("html").where("length(html) > 0").limit(DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame) -> DataFrame:
    """Rows (path, content) of archives that hold one record per page.

    Reads `page_id`, `url` and `html`; a null page is empty.  Of pages with
    equal payloads the one with the largest id keeps the payload, the others
    refer to it.  Rows that repeat that id keep theirs too.
    """
    dictionary, date = train_dictionary(pages), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=trained)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, held, number, task = [lead], 0, 0, TaskContext.get().partitionId()

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{task:05d}-{number:05d}.warc.zst"]), pa.array([b"".join(frames)], pa.binary())],
                names=["path", "content"])

        for batch in batches:
            for page_id, url, page, kept in zip(*batch.columns):
                page_id, kept = page_id.as_py(), kept.as_py()
                refers_to = None if kept == page_id else _urn(kept)
                frames.append(writer.compress(record(page_id, url.as_py(), (page.as_py() or "").encode(), refers_to, date)))
                held += len(frames[-1])
                if held >= ARCHIVE_BYTES:
                    yield archive()
                    frames, held, number = [lead], 0, number + 1
        if held:
            yield archive()

    hashed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                          F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("_sha"))
    repeated = hashed.groupBy("_sha").agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1")
    known = hashed.join(repeated, "_sha", "left").select(
        "page_id", "url", "html", F.when(F.col("_n").isNull(), F.col("page_id")).otherwise(F.col("_kept")).alias("kept"))
    return known.mapInArrow(run, "path string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of all archives, with its payload; a damaged archive fails the job."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for data in read_archive(content.as_py()):
                    rows.append(parse_record(data))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(run, RECORDS)


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    archives = stored(write_archives(read_table(spark, tables_dir, "pages")), "archives")
    return read_archives(archives).drop("payload")
