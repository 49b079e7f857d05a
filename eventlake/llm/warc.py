"""Web archives whose records share one Zstandard dictionary.

Pages resemble each other, but a record must be readable alone, so each is compressed on its own with a
dictionary built from a sample of the records. Every archive carries that dictionary in a leading
skippable frame and is thus readable without other files. Pages with the payload of an earlier page become
revisit records, which refer to it instead of repeating it.

Spark's text writer commits the archives, so a repeated task leaves no half-written or doubled one. It puts a
separator after every row; an empty skippable frame serves as such, and Zstandard readers pass over it. Each
archive holds the pages of one task and is read as one row, which Spark limits to 2 GB.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import stored
from eventlake.session import fresh_dir
from eventlake.sources.tables import read_table

DICTIONARY_BYTES = 64 * 1024
SAMPLE_PAGES = 2000  # about so many pages shape the dictionary
SAMPLE_CHARACTERS = 16 * 1024  # of a longer page, this much
MIN_REVISIT_BYTES = 0  # smaller payloads are stored each time
LEVEL = 6
SALTS = 16  # tasks that share the pages of one payload
BATCH_BYTES = 8 * 1024 * 1024

DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds an archive's dictionary
ZSTANDARD_FRAME = 0xFD2FB528
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)  # skippable frame without content, all ASCII
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def page_record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """The page as an HTTP response, or without its payload if it refers to another page."""
    payload = html.encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, http if refers_to is not None else http + payload)


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary for the records of ``pages``, from a sample of at most about 32 million characters.

    Empty when there are too few pages to learn from.
    """
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    sample = pages.sample(share, seed=0).select("page_id", "url", F.substring("html", 1, SAMPLE_CHARACTERS).alias("html"))
    records = {page_record(r.page_id, r.url, r.html, None, date) for r in sample.toLocalIterator()}
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(records)).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null for that page itself."""
    keyed = pages.withColumns({"digest": F.sha2("html", 256), "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS))})
    large = keyed.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    # one payload may belong to a third of all pages, so every group is joined in several parts. Spark knows the
    # size of a stored table: a small one is broadcast, which leaves the pages where they are
    salted = stored(repeated, "repeated-payloads").select("digest", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return keyed.join(salted, ["digest", "salt"], "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to compressed WARC files in ``path``.

    Of pages with equal html, the one with the smallest page_id is a response and the others revisit it; rows that repeat
    that page_id are responses too. A null html counts as empty, a null page_id as larger than any other. White
    space, control and non-ASCII characters in a url are percent-encoded. No pages give no archive. Other columns
    are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages, date)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        frames, size, started = [], 0, False
        for batch in batches:
            for values in zip(*(batch[name] for name in ("page_id", "url", "html", "refers_to"))):
                if not started:
                    started = True
                    if dictionary:
                        frames.append(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:archive:eventlake>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
                    frames.append(compressor.compress(_record(about, b"software: eventlake\r\nformat: WARC File Format 1.1\r\n")))
                page_id, url, html, refers_to = (v.as_py() for v in values)
                frames.append(compressor.compress(page_record(page_id, url, html, refers_to, date)))
                size += len(frames[-1])
                if size > BATCH_BYTES:
                    yield pa.record_batch([pa.array(frames, pa.binary())], names=["frame"])
                    frames, size = [], 0
        if frames:
            yield pa.record_batch([pa.array(frames, pa.binary())], names=["frame"])

    frames = with_first_copies(pages).mapInArrow(compressed, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def _dictionary_of(archive: bytes) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack("<II", archive[:8])
    if magic != DICTIONARY_FRAME:
        return None
    content = archive[8 : 8 + size]
    if struct.unpack("<I", content[:4])[0] == ZSTANDARD_FRAME:  # archives of other writers may compress it
        content = zstandard.ZstdDecompressor().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records_of(archive: bytes) -> Iterator[tuple]:
    """The page records of one archive, in its order; raises ValueError for a damaged payload."""
    if not archive:
        return
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary_of(archive))
    stream = io.BufferedReader(decompressor.stream_reader(archive, read_across_frames=True))
    while stream.readline():  # the version line
        record = _headers(stream)
        block = stream.read(int(record["content-length"]))
        stream.read(4)
        if record["warc-type"] not in ("response", "revisit"):
            continue
        body = io.BufferedReader(io.BytesIO(block))
        body.readline()
        http = _headers(body)
        digest = record["warc-payload-digest"].removeprefix("sha1:")
        payload, size = None, int(http["content-length"])
        if record["warc-type"] == "response":
            payload = body.read()
            if len(payload) != size or sha1_base32(payload) != digest:
                raise ValueError(f"damaged payload in record {record['warc-record-id']}")
        first = _page_id(record.get("warc-refers-to"))
        yield _page_id(record["warc-record-id"]), record["warc-target-uri"], record["warc-type"], first, size, digest, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the archives in ``path``.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload (null for revisits, and
    for all records unless ``payloads``). Each stored payload is checked against its digest.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, t) for column, t in zip(zip(*rows), types)], names=names)

        rows, size = [], 0
        for batch in batches:
            for archive in batch["content"]:
                for record in records_of(archive.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the whole pages table, then list what the archives hold."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
