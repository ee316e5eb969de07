import base64
import hashlib
import random
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm.queries import archived_pages, read_table
from tallyhouse.llm.warc import ArchiveOptions, read_archives, write_archives
from tests.llm.support import collect_by_id, random_text, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_records(pages):
    latest_id_by_html = {html or "": page_id for page_id, html in sorted(pages.items())}
    return {
        page_id: (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if latest_id_by_html[html or ""] == page_id
                else ("revisit", latest_id_by_html[html or ""])
            ),
        )
        for page_id, html in pages.items()
    }


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path):
    # The header injection and the nested record are synthetic test data.
    rows = [
        (1, None, None),
        (2, "", ""),
        (
            -3,
            "http://a.example/ü x\r\nWARC-Type: forged",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0é😀",
        ),
        (4, "http://a.example/long", random_text(random.Random(5), 400_000)),
        *(
            (page_id, f"http://b.example/{page_id}", "<p>same</p>")
            for page_id in range(10, 400)
        ),
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[2], (4, None, "A"), (None, "x", "y")], PAGES_SCHEMA
    )
    write_archives(
        pages_df.selectExpr("*", "1 AS payload", "2 AS original", "3 AS salt"),
        str(tmp_path / "out"),
    )
    records_df = read_archives(spark, str(tmp_path / "out"))
    metadata_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert collect_by_id(metadata_df, "page_id") == expected_records(
        {page_id: html for page_id, _, html in rows}
    )
    actual = collect_by_id(records_df, "page_id")
    assert [actual[page_id].payload for page_id in (1, 2, -3, 4)] == [
        None,
        b"",
        rows[2][2].encode(),
        rows[3][2].encode(),
    ]
    assert [actual[page_id].url for page_id in (1, -3)] == [
        "about:blank",
        "http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20forged",
    ]


def test_archive_starts_with_zstd_dictionary_and_has_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    options = ArchiveOptions(archive_bytes=50_000)
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_archives(
        read_table(spark, sample_dir, "pages"),
        str(tmp_path / "out"),
        options,
        warc_date,
    )
    records = read_archives(spark, str(tmp_path / "out")).collect()
    assert (
        len(list((tmp_path / "out").glob("*.warc.zst")))
        == len({record.archive for record in records})
        > 2
    )
    bytes_without_dictionary = 0
    for record in records:
        archive = Path(record.archive.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[record.frame_offset : record.frame_offset + record.frame_bytes]
        content = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert magic == 0x184D2A5D
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in content
        assert content.endswith(b"\r\n\r\n" + record.payload + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(content))
    assert (
        sum(record.frame_bytes for record in records) < 0.8 * bytes_without_dictionary
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "out"), ArchiveOptions(min_revisit_bytes=3))
    result_df = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "refers_to"
    )
    assert dict(result_df.collect()) == {1: None, 2: None, 3: 4, 4: None}


def test_rejects_existing_output_directory_and_truncated_archive(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "u", "some page")], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(tmp_path / "out"))
    # Simulate corruption by truncating a copy of the archive.
    (tmp_path / "cut.warc.zst").write_bytes(
        next((tmp_path / "out").glob("*.warc.zst")).read_bytes()[:-15]
    )
    with pytest.raises(PythonException, match="ends within the frame"):
        read_archives(spark, str(tmp_path / "cut.warc.zst")).collect()


def test_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_query_returns_one_record_per_page(spark, sample_dir):
    pages = {
        row["page_id"]: row["html"] for row in read_table_rows(sample_dir, "pages")
    }
    assert collect_by_id(
        archived_pages(spark, sample_dir), "page_id"
    ) == expected_records(pages)
