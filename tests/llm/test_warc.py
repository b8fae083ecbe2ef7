"""Tests for WARC archives of synthetic pages: round trips, file layout, determinism and commits."""

import base64
import gzip
import hashlib
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from revspine.llm import jobs
from revspine.llm.warc import read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, stored
from tests.support import collect_sorted_rows, stopped_at_write

SCHEMA = "page_id long, url string, html string"
TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5)
PAGES = [
    (n, f"https://example.org/{n}", random.Random(n % 400).randbytes(300).hex())
    for n in range(600)
]


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, payload in sorted(
        {(n, (html or "").encode()) for n, _, html in pages if n is not None}
    ):
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_fields,
            )
        )
    return records


def collect_records(pages):
    return collect_sorted_rows(
        pages, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_warc_files(folder):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(folder).glob("*/*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc"))
    return (
        folder,
        write_warc(
            make_documents(spark, PAGES, SCHEMA), folder, TIMESTAMP, file_bytes=8_000
        ).collect(),
    )


@pytest.mark.parametrize("least", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "long" * 2_000_000,
    ]
    pages = [(n, None, text) for n, text in enumerate(texts * 2, start=-3)]
    pages += [(99, "http://a/ü b\r\nWARC-Type: forged", "twice")] * 2 + [
        (None, "http://b", "no id")
    ]
    folder = str(tmp_path / "with space and %41")
    write_warc(
        make_documents(spark, pages, SCHEMA), folder, TIMESTAMP, min_revisit_bytes=least
    )

    actual = read_warc(spark, folder).toArrow()
    assert collect_records(actual) == expected_records(pages, least)
    payloads = dict(collect_sorted_rows(actual, "page_id", "payload"))
    for page_id, original_id in collect_sorted_rows(actual, "page_id", "refers_to"):
        expected_payload = next(
            (text or "").encode() for n, _, text in pages if n == page_id
        )
        assert (
            payloads[page_id if original_id is None else original_id]
            == expected_payload
        )
    urls = dict(collect_sorted_rows(actual, "page_id", "url"))
    assert (urls[0], urls[99]) == (
        "urn:page:0",
        "http://a/%C3%BC%20b%0D%0AWARC-Type:%20forged",
    )


def test_files_roll_over_at_size_limit_in_id_order_and_match_manifest(archive):
    folder, manifest = archive
    files, all_page_ids = read_warc_files(folder), []
    assert [entry.file for entry in manifest] == list(files) and not list(
        Path(folder).glob("*/*.open")
    )
    assert (
        len({name.split("-")[1] for name in files}) > 8
        and "shard-00000-00001.warc.gz" in files
    )
    for entry, content in zip(manifest, files.values()):
        page_ids = list(
            map(int, re.findall(rb"\r\nWARC-Page-ID: (\d+)", gzip.decompress(content)))
        )
        assert entry[1:] == (
            len(page_ids),
            len(content),
            hashlib.sha256(content).hexdigest(),
            page_ids[0],
            page_ids[-1],
        )
        assert len(content) <= 8_000
        all_page_ids += page_ids
    assert all_page_ids == list(range(600))


def test_record_ids_are_unique_and_revisits_refer_to_responses(archive):
    text = gzip.decompress(b"".join(read_warc_files(archive[0]).values())).decode()
    type_by_id = {
        record_id: record_type
        for record_type, record_id in re.findall(
            r"WARC/1.1\r\nWARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", text
        )
    }
    assert (
        len(type_by_id)
        == text.count("WARC-Date: 2025-01-02T03:04:05Z")
        == 600 + len(archive[1])
    )
    assert [
        type_by_id[record_id]
        for record_id in re.findall(r"WARC-Refers-To: (\S+)", text)
    ] == ["response"] * 200


def test_output_is_byte_identical_regardless_of_input_partitioning(
    spark, archive, tmp_path
):
    write_warc(
        make_documents(spark, PAGES[::-1], SCHEMA).repartition(7),
        str(tmp_path),
        TIMESTAMP,
        file_bytes=8_000,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])


def test_read_ignores_uncommitted_archives_and_files_not_in_manifest(spark, tmp_path):
    write_warc(make_documents(spark, PAGES[:2], SCHEMA), str(tmp_path), TIMESTAMP)
    committed_file = next(tmp_path.glob("*/*.warc.gz"))
    committed_file.with_name("shard-99999-00000.warc.gz").write_bytes(
        committed_file.read_bytes()
    )
    with stopped_at_write(1):
        write_warc(make_documents(spark, PAGES, SCHEMA), str(tmp_path), TIMESTAMP)
    assert collect_records(read_warc(spark, str(tmp_path))) == expected_records(
        PAGES[:2]
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda content: content.replace(b"200 OK", b"200 KO"), "is damaged"),
        (lambda content: b"", "manifest lists"),
    ],
)
def test_read_raises_on_corrupt_file(spark, tmp_path, damage, complaint):
    write_warc(make_documents(spark, PAGES[:1], SCHEMA), str(tmp_path), TIMESTAMP)
    (path,) = tmp_path.glob("*/*.warc.gz")
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_job_archives_every_page(spark, small_dir):
    assert collect_records(jobs.archive_pages(spark, small_dir)) == expected_records(
        collect_sorted_rows(stored(small_dir, "pages"))
    )
