import gzip
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.errors import InvalidArgumentError
from candlemill.llm import queries, queries_sql
from candlemill.llm.warc import read_warc, write_warc
from candlemill.llm.warc_format import WarcReader, WarcRecord, encode_record
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import make_df, random_text
from tests.samples import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL that attempts header injection and a page body that looks like a WARC record.
PAGES = [
    (5, "http://a.example/", "é" * 50),
    (3, None, "é" * 50),
    (9, "http://b.example/\r\nWARC-Type: revisit", "é" * 50),
    (1, "http://c.example/", "x" * 99),
    (2, "http://c.example/", "x" * 99),
    (4, "http://d.example/", None),
    (6, "http://d.example/", ""),
    (7, "http://e.example/", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (8, "http://f.example/", random_text(Random(0), 100_000)),
]


def member(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def records_in_ranges(data: bytes, split_bytes: int) -> list[WarcRecord]:
    reader = WarcReader(pa.BufferReader(data))
    return [
        record
        for start in range(0, len(data), split_bytes)
        for record in reader.records(start, start + split_bytes)
    ]


def read_in_ranges(data: bytes, split_bytes: int) -> list[bytes | None]:
    return [
        record.block if record.headers else None
        for record in records_in_ranges(data, split_bytes)
    ]


@pytest.mark.parametrize("size", [997, 16_384, 70_001, 10**7])
def test_splits_yield_each_record_once_with_uncompressed_nested_archive(size):
    rng = Random(1)
    nested_archive = b"".join(member(rng.randbytes(2000)) for _ in range(100))
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        *map(rng.randbytes, [3000] * 30),
        b"",
        member(b"last"),
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


def test_split_can_start_at_any_byte_offset():
    blocks = [b"one", b"two", b"three"]
    assert read_in_ranges(b"".join(map(member, blocks)), 1) == blocks


@pytest.mark.parametrize("size", [5000, 100_000, 10**7])
def test_corrupt_record_is_reported_once_without_affecting_others(size):
    blocks = [Random(seed).randbytes(4000) for seed in range(60)]
    members = list(map(member, blocks))
    # Deliberately corrupt the archive: overwrite bytes in one record and truncate the last one.
    members[30] = members[30][:100] + bytes(50) + members[30][150:]
    assert read_in_ranges(b"".join(members)[:-9], size) == [
        *blocks[:30],
        None,
        *blocks[31:-1],
        None,
    ]


def corrupt_member(data: bytes, fault: str) -> bytes:
    """Return a copy of a gzip member with the given fault injected."""
    return {
        "content": data[:100] + bytes(50) + data[150:],
        "start": bytes(30) + data[30:],
        "cut": data[:300],
    }[fault]


@pytest.mark.parametrize("size", [97, 5000, 70_001, 10**7])
@pytest.mark.parametrize("fault", ["content", "start", "cut"])
def test_recovers_all_valid_records_between_nearby_corrupt_records(size, fault):
    blocks = [Random(seed).randbytes(2000) for seed in range(100)]
    members = [
        corrupt_member(member(block), fault) if n in (40, 65) else member(block)
        for n, block in enumerate(blocks)
    ]
    records = records_in_ranges(b"".join(members), size)
    assert [record.block for record in records] == [
        b"" if n in (40, 65) else block for n, block in enumerate(blocks)
    ]
    assert [record.end - record.offset for record in records] == list(map(len, members))
    unconfirmed_indices = [
        n for n, record in enumerate(records) if not record.confirmed
    ]
    assert unconfirmed_indices == ([] if fault == "content" else list(range(41, 65)))


def test_archive_nested_in_corrupt_record_is_skipped_or_flagged():
    outer = member(b"x" * 200 + member(b"inner") + b"x", level=0)
    for fault, expected in [
        ("content", [(b"", True)]),
        ("start", [(b"", True), (b"inner", False), (b"", True)]),
    ]:
        records = records_in_ranges(
            member(b"first") + corrupt_member(outer, fault) + member(b"last"), 50
        )
        assert [(record.block, record.confirmed) for record in records] == [
            (b"first", True),
            *expected,
            (b"last", True),
        ]


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(st.integers(0, 29), st.sampled_from(["content", "start", "cut"])),
    st.integers(3000, 99_999),
)
def test_records_are_independent_of_split_size_despite_corruption(faults, size):
    blocks = [Random(seed).randbytes(9000) for seed in range(30)]
    data = b"".join(
        corrupt_member(data, faults[n]) if n in faults else data
        for n, data in enumerate(map(member, blocks))
    )
    records = records_in_ranges(data, size)
    assert records == records_in_ranges(data, len(data))
    assert [record.block for record in records if record.headers] == [
        blocks[n] for n in range(30) if n not in faults
    ]


def test_pages_round_trip_through_warc(spark, tmp_path):
    output_dir = tmp_path / "my crawl"
    pages = [*PAGES, PAGES[1], (None, None, "no id")]
    assert write_warc(make_df(spark, pages, SCHEMA), str(output_dir)) == len(pages)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    records = read_warc(spark, str(output_dir), split_bytes=10_000).selectExpr(
        "int(headers['warc-page-id']) AS id", "*"
    )
    expected = [
        (n, "revisit", b"") if n in (5, 9) else (n, "response", (html or "").encode())
        for n, _, html in pages
    ]
    assert collect_sorted_rows(records, "id", "record_type", "payload") == sorted(
        expected, key=lambda row: row[0] or 0
    )
    urls = dict(collect_sorted_rows(records, "id", "url"))
    assert (urls[3], urls[9]) == (None, "http://b.example/%0D%0AWARC-Type: revisit")
    with pytest.raises(InvalidArgumentError, match="already exists"):
        write_warc(make_df(spark, pages, SCHEMA), str(output_dir))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd pages", "no pages"])
def test_revisit_records_resolve_to_original_response_payload(spark, tmp_path, pages):
    make_df(spark, pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        queries.warc_round_trip(spark, str(tmp_path)),
        run_sql(queries_sql.ARCHIVED_PAGES, str(tmp_path)),
    )
