import base64
import gzip
import hashlib
from datetime import UTC, datetime
from random import Random

import pytest

from kickstand.llm import queries, warc
from tests.compare import collect_sorted_rows
from tests.llm.samples import make_pages_df, generate_prose, read_rows

CRAWLED_AT = datetime(2024, 1, 2, tzinfo=UTC)


def make_third_party_record(record_number: int, block: bytes) -> bytes:
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_number}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_round_trip(spark, sample_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in sorted(read_rows(sample_dir, "pages", "page_id", "html"))
    }
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, True)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload], True)
        )
        for page_id, payload in payloads.items()
    ]
    assert collect_sorted_rows(queries.warc_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts, min_revisit_bytes):
    nested_record = make_third_party_record(1, b"x").decode() + "é"
    long_page = generate_prose(1, 1000) * 900
    rows = [
        (-1, None, None),
        (2, "http://a/\r\nWARC-Type: x é", ""),
        (3, "u", nested_record),
        (4, "u", long_page),
    ]
    rows += [(page_id, "u", "copy") for page_id in range(10, 700)]
    raw_dir = f"{tmp_path}/a b"
    splittable_dir = f"file://{tmp_path}/c d"
    warc.write_archives(
        make_pages_df(spark, [*rows, rows[2], (None, "u", "x")]),
        raw_dir,
        CRAWLED_AT,
        min_revisit_bytes,
    )
    assert sum(
        row.records
        for row in warc.normalise_archives(spark, raw_dir, splittable_dir).collect()
    ) == len(rows)

    records_df = warc.read_records(
        warc.read_index(spark, splittable_dir), splittable_dir
    ).filter("is_intact")
    assert collect_sorted_rows(
        records_df.select(
            *map(warc.page_id_of, ["record_id", "refers_to"]),
            "url",
            "payload",
            "payload_bytes",
        )
    ) == [
        (
            (-1, None, "about:blank", b"", 0)
            if min_revisit_bytes
            else (-1, 2, "about:blank", None, 0)
        ),
        (2, None, "http://a/%0D%0AWARC-Type:%20x%20%C3%A9", b"", 0),
        (3, None, "u", nested_record.encode(), len(nested_record) + 1),
        (4, None, "u", long_page.encode(), len(long_page)),
        *((page_id, 699, "u", None, 4) for page_id in range(10, 699)),
        (699, None, "u", b"copy", 4),
    ]


def test_revisit_records_resolve_to_referenced_payload(spark, tmp_path, no_broadcasts):
    html_by_id = {1: "lost", 2: "lost", 3: None, 4: "", 5: "own"} | dict.fromkeys(
        range(10, 700), "copy"
    )
    raw_dir = f"{tmp_path}/whole"
    splittable_dir = f"{tmp_path}/splittable"
    warc.write_archives(
        make_pages_df(
            spark, [(page_id, "u", html) for page_id, html in html_by_id.items()]
        ),
        raw_dir,
        CRAWLED_AT,
    )
    warc.normalise_archives(spark, raw_dir, splittable_dir)

    index_df = warc.read_index(spark, splittable_dir).filter(
        warc.page_id_of("record_id") != 2
    )
    records_df = warc.read_resolved_records(index_df, splittable_dir)
    assert collect_sorted_rows(
        records_df.select(warc.page_id_of("record_id"), "payload", "is_intact")
    ) == [
        (1, None, False),
        *(
            (page_id, (html or "").encode(), True)
            for page_id, html in html_by_id.items()
            if page_id > 2
        ),
    ]


def test_normalisation_is_lossless_and_reports_corruption(spark, tmp_path):
    records = [
        make_third_party_record(number, Random(number).randbytes(size))
        for number, size in enumerate([0, 70, 500_000])
    ]
    stream = b"".join(records)
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    source_dir.mkdir()
    # The last three archives are intentionally corrupt.
    archives = {
        "whole": (gzip.compress(stream), 3),
        "cut-anywhere": (gzip.compress(stream[:100]) + gzip.compress(stream[100:]), 3),
        "truncated": (gzip.compress(stream)[:-9000], 2),
        "short-block": (gzip.compress(stream[:-9000]), 2),
        "no-archive": (gzip.compress(b"hello\n"), 0),
    }
    for name, (content, _) in archives.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)
    report_df = warc.normalise_archives(
        spark, str(source_dir), str(target_dir)
    ).selectExpr("archive", "records", "damage IS NULL")
    assert collect_sorted_rows(report_df) == sorted(
        (f"{name}.warc.gz", count, count == 3) for name, (_, count) in archives.items()
    )

    index_df = warc.read_index(spark, str(target_dir))
    for name, offset, length, record_type, record_id, _ in index_df.collect():
        gzip_member = (target_dir / name).read_bytes()[offset : offset + length]
        assert (record_type, gzip.decompress(gzip_member)) == (
            "resource",
            records[int(record_id[-2])],
        )
    assert gzip.decompress((target_dir / "whole.warc.gz").read_bytes()) == stream
    single_record_df = warc.read_records(
        index_df.filter("archive = 'whole.warc.gz' AND record_id = '<urn:x:1>'"),
        str(target_dir),
    )
    assert collect_sorted_rows(single_record_df.select("payload")) == [
        (Random(1).randbytes(70),)
    ]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), str(target_dir))


def test_empty_input_round_trips(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []
