"""Tests for WARC archives: lossless round trips and byte-level compatibility with other readers."""

import base64
import hashlib
import io
import os
import re
import struct

import pytest
import zstandard
from pyspark import TaskContext

from sparkwrangle.llm import jobs, web_archives
from sparkwrangle.llm.warc_format import DamagedArchiveError, read_records
from sparkwrangle.llm.web_archives import (
    read_archives,
    resolve_revisits,
    write_archives,
)
from sparkwrangle.session import changed_settings
from tests.llm.corpus import prose, read_table_rows, create_table_df, write_corpus
from tests.support import NO_BROADCAST_CONF, assert_rows, sample_data_dir


def expected_report(pages):
    first_page_ids, report = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_page_ids else "response"
        report.append(
            (page_id, len(payload), digest, record_type, first_page_ids.get(payload))
        )
        first_page_ids.setdefault(payload, page_id)
    return report


def make_edge_case_pages():
    pages = [
        (i, f"https://a.example/{i}", f"<p>{prose(i if i % 3 else 0)}</p>")
        for i in range(90, 0, -1)
    ]
    pages += [
        (100, None, None),
        (101, "https://a.example/я", ""),
        (None, "https://a.example/x", pages[0][2]),
    ]
    pages += [(-7, "https://a.example/twin", "<p>twin 😀\x00</p>")] * 3 + [
        pages[0],
        (5, "https://b.example/", "other"),
    ]
    return pages + [
        (102, "u", prose(1, 300_000)),
        (103, "u", "=" * 500_000),
        (104, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]


@pytest.fixture(scope="module")
def sample_archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    return archive_dir, jobs.archive_pages(
        spark, sample_data_dir("sf0.01"), str(archive_dir)
    )


def test_sample_report_matches_python_reference(sample_archives):
    pages = read_table_rows(
        sample_data_dir("sf0.01"), "pages", "page_id", "url", "html"
    )
    assert_rows(sample_archives[1], expected_report(pages))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, settings
):
    pages = make_edge_case_pages()
    with changed_settings(spark, settings):
        files = write_archives(
            create_table_df(spark, "pages", pages), str(tmp_path / "папка 1")
        ).collect()
        records = resolve_revisits(
            read_archives(spark, str(tmp_path / "папка 1"))
        ).toArrow()
    expected = [
        (page_id, url or "about:blank", (html or "").encode())
        for page_id, url, html in pages
    ]
    assert_rows(records.select(["page_id", "url", "payload"]), expected)
    report = records.select(
        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    )
    assert_rows(report, expected_report(pages))
    assert sum(file.n_responses for file in files) == len(
        {payload for *_, payload in expected}
    )
    assert len(set(records["record_id"].to_pylist())) == len(pages)


def test_records_support_random_access_using_embedded_dictionary(
    spark, sample_archives
):
    archive_dir = sample_archives[0]
    size_with_dict = 0
    size_without_dict = 0
    for row in read_archives(spark, str(archive_dir)).collect():
        data = (archive_dir / row.archive).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[row.offset : row.offset + row.length]
        frame_params = zstandard.get_frame_parameters(frame)
        assert (
            magic == 0x184D2A5D
            and frame_params.has_checksum
            and frame_params.dict_id == dictionary.dict_id() != 0
        )

        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, block = re.fullmatch(
            rb"(WARC/1\.1\r\n.*?)\r\n\r\n(.*)\r\n\r\n", record, re.DOTALL
        ).groups()
        assert header.endswith(b"Content-Length: %d" % len(block)) and block.endswith(
            row.payload or b""
        )
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert size_with_dict < 0.8 * size_without_dict


def test_corrupt_archive_raises_instead_of_dropping_records(sample_archives):
    data = min(sample_archives[0].glob("*.warc.zst")).read_bytes()
    for corrupted in (
        data[:-9],
        data[:-30] + bytes([data[-30] ^ 1]) + data[-29:],
        data + b"junk",
    ):
        with pytest.raises(DamagedArchiveError, match="at byte"):
            list(read_records(io.BytesIO(corrupted)))


def test_url_cannot_inject_headers_and_archives_are_never_overwritten(spark, tmp_path):
    pages_df = create_table_df(
        spark, "pages", [(1, "https://a.example/a b\r\nWARC-Type: revisit", "x")]
    )
    write_archives(pages_df, str(tmp_path))
    expected = [("https://a.example/a%20b%0D%0AWARC-Type:%20revisit", "response")]
    assert_rows(
        read_archives(spark, str(tmp_path)).select("url", "record_type"), expected
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    write_archive = web_archives._write_archive

    def write_then_crash(batches, **options):
        yield from write_archive(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    monkeypatch.setattr(web_archives, "_write_archive", write_then_crash)
    pages = make_edge_case_pages()[:90]
    assert_rows(
        jobs.archive_pages(spark, write_corpus(tmp_path, pages=pages)),
        expected_report(pages),
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    report_df = jobs.archive_pages(spark, write_corpus(tmp_path), str(tmp_path / "out"))
    assert report_df.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert report_df.isEmpty() and not list((tmp_path / "out").iterdir())
