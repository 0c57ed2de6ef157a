"""Round-trip tests for WARC archives, using synthetic pages and simulated file corruption."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest

from tallyfit.llm import warc
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    with_conflicting_columns,
)
from tests.support import create_df

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n http://folded.example/\r\n"
    b"Content-Length: 16\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\x00\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nend\r\n\r\n",
]


def round_trip(spark, rows, folder, **options):
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )
    raw_dir = f"{folder}/whole files"
    normalised_dir = f"{folder}/mem bérs"
    write_summary = warc.write_archives(pages, raw_dir, **options)
    normalise_summary = warc.normalise_archives(
        spark, raw_dir, normalised_dir
    ).collect()
    assert sum(row.n_records for row in write_summary.collect()) == len(rows)
    assert sum(row.n_records for row in normalise_summary if row.error is None) == len(
        rows
    )
    return warc.read_records(warc.read_index(spark, normalised_dir))


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        generate_long_text(),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ]
    urls = [
        None,
        "http://é.example/\r\nWARC-Type: revisit",
        *["http://example.net/"] * 50,
    ]
    records = round_trip(spark, list(zip(range(99), urls, htmls)), tmp_path).collect()
    records_by_id = {int(record.page_id): record for record in records}
    assert [
        records_by_id[page_id].payload.decode() for page_id in range(len(records))
    ] == htmls
    assert {record.record_type for record in records} == {"response"}
    assert (records_by_id[0].url, records_by_id[1].url) == (
        None,
        "http://é.example/%0D%0AWARC-Type: revisit",
    )


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_duplicate_payloads_become_revisits_of_min_page_id(
    spark, tmp_path, as_if_large, min_bytes
):
    pages = [
        (5, None),
        (4, ""),
        (9, "ab"),
        (8, "ab"),
        (1, "only"),
        (None, "common"),
        (None, "x"),
    ]
    pages += [(page_id, "common") for page_id in [10, 11, *range(10, 200)]]
    rows = [(page_id, "http://example.net/", html) for page_id, html in pages]
    records = round_trip(spark, rows, tmp_path, min_revisit_bytes=min_bytes)
    assert records.where("record_type = 'revisit' and payload_bytes > 0").isEmpty()

    expected = []
    for page_id, url, html in rows:
        matching_ids = [
            other_id
            for other_id, other_html in pages
            if other_id
            and get_payload_length_and_digest(other_html)
            == get_payload_length_and_digest(html)
        ]
        is_revisit = (
            page_id
            and get_payload_length_and_digest(html)[0] >= min_bytes
            and page_id != min(matching_ids)
        )
        record_type, original_id = (
            ("revisit", str(min(matching_ids))) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id and str(page_id),
                url,
                record_type,
                *get_payload_length_and_digest(html),
                original_id,
            )
        )
    assert Counter(map(tuple, warc.resolve_revisits(records).collect())) == Counter(
        expected
    )


def test_each_record_is_written_unchanged_as_one_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    for name, members in {
        "one": [warc_bytes],
        "ragged": [warc_bytes[:70], warc_bytes[70:]],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(
            b"".join(map(gzip.compress, members))
        )
    warc.normalise_archives(
        spark, [f"{tmp_path}/one", f"{tmp_path}/ragged"], f"{tmp_path}/out"
    )

    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) == 2 and len(list((tmp_path / "out").iterdir())) == 4
    for archive in archives:
        data, index_path = archive.read_bytes(), archive.with_name(
            f"{archive.name}.idx"
        )
        index = [json.loads(line) for line in index_path.read_text().splitlines()]
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert [*map(gzip.decompress, members)] == THIRD_PARTY_RECORDS and b"".join(
            members
        ) == data
    filtered_index_df = warc.read_index(spark, f"{tmp_path}/out").where(
        "url = 'http://folded.example/'"
    )
    payloads = [
        record.payload for record in warc.read_records(filtered_index_df).collect()
    ]
    assert payloads == [b"\r\n\r\nWARC/1.0\r\n\xff\x00"] * 2


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    invalid_length_header = b"WARC/1.0\r\nContent-Length: 999999999999999\r\n\r\n"
    corrupt_files = {
        "cut-record": (gzip.compress(warc_bytes[:-6]), 2),
        "cut-stream": (gzip.compress(warc_bytes)[:-4], 3),
        "not-gzip": (warc_bytes, 0),
        "not-warc": (gzip.compress(THIRD_PARTY_RECORDS[0] + b"<html>"), 1),
        "wrong-length": (
            gzip.compress(THIRD_PARTY_RECORDS[0] + invalid_length_header),
            1,
        ),
    }
    (tmp_path / "in").mkdir()
    for name, (data, _) in corrupt_files.items():
        (tmp_path / "in" / name).write_bytes(data)
    summary = warc.normalise_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()
    recovered_counts = {
        row.source.rpartition("/")[2]: row.n_records for row in summary if row.error
    }
    assert recovered_counts == {
        name: count for name, (_, count) in corrupt_files.items()
    }
    assert warc.read_records(warc.read_index(spark, f"{tmp_path}/out")).count() == 7


def test_empty_input_returns_no_records_and_existing_output_dir_is_rejected(
    spark, tmp_path
):
    assert warc.resolve_revisits(round_trip(spark, [], tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        round_trip(spark, [], tmp_path)
