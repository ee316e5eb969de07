"""Read and write WARC files with per-record compression and a shared Zstandard dictionary.

The files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the dictionary, then one
frame per record, so a reader can seek to any record. The dictionary holds content common to many records, such as
headers and page templates, which per-record compression would otherwise repeat in every frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import slice_by_bytes
from tallyhouse.llm.frames import (
    bounded_sample,
    deduplicate_by_id,
    add_salt,
    aggregate_salted,
    join_salted_aggregates,
)

# The first of the 16 skippable-frame magic numbers, and the one in that range that marks a dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EXTENSION = ".warc.zst"
BLANK_LINE = b"\r\n\r\n"
# Dictionary training fails with fewer than roughly this many samples.
MIN_DICTIONARY_SAMPLES = 16
READ_BYTES = 1 << 14
RECORDS_PER_BATCH = 500

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "frame_offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives.

    ``crawl`` is included in every record id. Payloads under ``min_revisit_bytes`` are never deduplicated. The
    dictionary is trained on at most ``sample_records`` records, each with its payload truncated to ``sample_bytes``.
    A file rolls over once it reaches ``archive_bytes``; each task buffers one whole file in memory.
    """

    crawl: str = "crawl"
    min_revisit_bytes: int = 0
    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_bytes: int = 32 << 10
    archive_bytes: int = 32 << 20


def write_archives(
    pages: DataFrame,
    directory: str,
    options: ArchiveOptions = ArchiveOptions(),
    captured_at: datetime | None = None,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as ``.warc.zst`` files to a directory that must not exist yet.

    Among pages with identical payloads, the highest id is written as a ``response`` and the rest as ``revisit``
    records. A null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Pages with a null
    id are dropped, and duplicate ids are resolved by keeping the maximum html. Empty input produces no archives.

    Files go through Spark's own writer, so task retries leave no partial or duplicate archives.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    build_archives = partial(
        _build_archives,
        dictionary=_train_zstd_dictionary(payloads, options, date),
        options=options,
        date=date,
    )
    archives = _add_original_page(payloads, options.min_revisit_bytes).mapInArrow(
        build_archives, "archive binary"
    )
    # The text writer appends a line separator to each row's bytes. Use an empty skippable frame, which readers ignore.
    line_sep = struct.pack(SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, 0).decode()
    archives.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1).text(
        directory, "none", line_sep
    )
    _rename_archives(pages.sparkSession, directory)


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the records written by :func:`write_archives` into a DataFrame with schema ``RECORD_SCHEMA``.

    For a revisit record, ``payload`` is null and the size and digest describe the original payload. ``archive``,
    ``frame_offset`` and ``frame_bytes`` locate a record. A corrupt frame or a digest mismatch fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(directory)
    )
    return files.select("path", "content").mapInArrow(
        _read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _add_original_page(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload."""
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256 instead of the digest in the WARC header.
    salted = add_salt(
        payloads.withColumn("content", F.unhex(F.sha2("payload", 256))), "page_id"
    )
    original_page = F.max(F.struct("page_id", "url")).alias("original")
    groups = aggregate_salted(
        salted.where(F.length("payload") >= min_bytes),
        ["content"],
        original_page,
        F.count("*").alias("copies"),
    )
    return join_salted_aggregates(
        salted, groups.where("copies > 1"), ["content"], "left"
    ).drop("content", "copies")


def _train_zstd_dictionary(
    payloads: DataFrame, options: ArchiveOptions, date: str
) -> bytes:
    truncate_exprs = (
        f"substring({name}, 1, {options.sample_bytes}) AS {name}"
        for name in ("url", "payload")
    )
    pages = [
        page.asDict()
        for page in bounded_sample(
            payloads, options.sample_records, "page_id", *truncate_exprs
        ).collect()
    ]
    pages += [
        {"page_id": i, "url": None, "payload": b""}
        for i in range(MIN_DICTIONARY_SAMPLES - len(pages))
    ]
    samples = [_serialize_record(options.crawl, date, **page) for page in pages]
    return zstandard.train_dictionary(
        options.dictionary_bytes, samples, k=512, d=8, level=options.level
    ).as_bytes()


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + BLANK_LINE
    )


def _serialize_record(
    crawl: str,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    def format_record_id(record_page_id: int) -> str:
        return f"<urn:crawl:{quote(crawl)}:{record_page_id}>"

    def format_target_uri(raw_url: str | None) -> str:
        return quote(raw_url or "about:blank", safe=punctuation)

    is_revisit = original is not None and original["page_id"] != page_id
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = format_record_id(original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    return (
        _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def _build_archives(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    options: ArchiveOptions,
    date: str,
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress a partition's pages into complete archive files, one file per output row."""
    compressor = zstandard.ZstdCompressor(
        options.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dictionary = zstandard.compress(dictionary)
    dictionary_frame = (
        struct.pack(
            SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dictionary)
        )
        + compressed_dictionary
    )
    pages = (
        page
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    frames = bytearray()
    for page in pages:
        frames += compressor.compress(_serialize_record(options.crawl, date, **page))
        if len(frames) >= options.archive_bytes:
            yield pa.record_batch({"archive": [dictionary_frame + frames]})
            frames.clear()
    if frames:
        yield pa.record_batch({"archive": [dictionary_frame + frames]})


def _rename_archives(spark: SparkSession, directory: str) -> None:
    """Rename the non-empty ``.txt`` part files to the ``.warc.zst`` extension that other tools expect."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(directory).getFileSystem(spark._jsc.hadoopConfiguration())
    listing = file_system.listStatusIterator(hadoop_path(directory))
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            if not file_system.rename(
                status.getPath(),
                hadoop_path(directory, name.removesuffix(".txt") + EXTENSION),
            ):
                raise OSError(f"Could not rename {name} in {directory}.")


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record's frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        start = position
        magic, size = struct.unpack_from(SKIPPABLE_HEADER_FORMAT, archive, start)
        if magic >> 4 == SKIPPABLE_MAGIC >> 4:
            position += struct.calcsize(SKIPPABLE_HEADER_FORMAT) + size
            if magic == DICTIONARY_MAGIC:
                content = bytes(archive[position - size : position])
                dictionary = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        decoded_chunks = []
        while not frame_decoder.eof:
            chunk = archive[position : position + READ_BYTES]
            if not chunk:
                raise ValueError(f"The archive ends within the frame at byte {start}.")
            decoded_chunks.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield start, position - start, b"".join(decoded_chunks)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict[str, object]:
    def parse_page_id(record_id: str) -> int:
        return int(record_id.rstrip(">").rpartition(":")[2])

    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and _compute_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": parse_page_id(fields["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        _parse_record(record)
        | {"archive": path, "frame_offset": offset, "frame_bytes": size}
        for batch in batches
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        )
        for offset, size, record in _iter_frames(memoryview(content.as_buffer()))
    )
    while rows := list(islice(records, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
