import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import pytest

from tableferry.llm import queries
from tableferry.llm.warc_reader import read_warc
from tableferry.llm.warc_writer import write_warc
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(name: str, block: bytes, content_length: int | None = None) -> bytes:
    """Build a synthetic WARC record without using the library's writer."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: test:{name}\r\nNote: folded\r\n\tline\r\n"
    return (
        f"{header}Content-Length: {len(block) if content_length is None else content_length}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def stored(data: bytes) -> bytes:
    """Wrap data in an uncompressed gzip member, so any nested member appears verbatim in the output."""
    return gzip.compress(data, 0)


@pytest.mark.parametrize("split_bytes", [450, 1 << 20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for name, pack in (("a.warc", bytes), ("b c.warc.gz", stored)):
        nested = b"".join(pack(record(f"nested-{n}", b"inner")) for n in range(12))
        # The third block's nested record shares the outer record's terminator, so it is followed by a real record.
        blocks = [
            b"first",
            nested,
            record("merging", b"tail")[:-4],
            b"",
            b"WARC/1.0\r\n\x1f\x8b\x08" * 3,
            b"last",
        ]
        packed = [pack(record(str(n), block)) for n, block in enumerate(blocks)]
        (tmp_path / name).write_bytes(b"".join(packed))
        offsets = accumulate(map(len, packed), initial=0)
        for index, (block, offset) in enumerate(zip(blocks, offsets)):
            expected.append((name, offset, f"test:{index}", block, "folded line"))
    records_df = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    actual_df = records_df.selectExpr(
        "substring_index(path, '/', -1)",
        "offset",
        "target_uri",
        "payload",
        "fields['note']",
    )
    assert_same_rows(actual_df, expected)


def test_reports_corrupt_records_without_affecting_other_files(spark, tmp_path):
    # These archives are intentionally corrupt.
    valid_record = record("good", b"x" * 150)
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "wrong-length.warc").write_bytes(
        valid_record + record("short", b"abcdef", 3) + valid_record
    )
    (tmp_path / "headless.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "cut.warc.gz").write_bytes(
        stored(valid_record) + stored(valid_record)[:-3]
    )
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(valid_record * 2))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(valid_record)
    records_df = read_warc(spark, str(tmp_path), split_bytes=400)
    assert_same_rows(
        records_df.selectExpr(
            "substring_index(path, '/', -1)", "offset", "record_type"
        ),
        [
            *(
                (name, 0, "resource")
                for name in ("cut.warc", "wrong-length.warc", "cut.warc.gz")
            ),
            *[("one-member.warc.gz", 0, "resource")] * 2,
            ("cut.warc", len(valid_record), "damaged"),
            ("wrong-length.warc", len(valid_record), "damaged"),
            ("headless.warc", 0, "damaged"),
            ("cut.warc.gz", len(stored(valid_record)), "damaged"),
        ],
    )


@pytest.mark.parametrize("gzip_level", [1, None])
def test_edge_case_pages_round_trip_with_revisits(
    spark, documents, tmp_path, gzip_level
):
    page = "<p>é\r\n\r\n🙂</p>"
    long_page = generate_text("page", 30_000)
    embedded_record = record("quoted", b"text").decode()
    rows = [
        (7, "http://example.org/7", page),
        *[(3, "http://example.org/a b\r\nWARC-Type: forged", page)] * 2,
        (None, "http://example.org/nameless", page),
        (4, None, None),
        (5, "", ""),
        (6, "http://example.org/6", long_page),
        (None, "http://example.org/quote", embedded_record),
    ]
    archives = write_warc(
        documents(rows, PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
        gzip_level=gzip_level,
    ).collect()
    assert sum(archive.records for archive in archives) == len(rows)
    records = read_warc(spark, str(tmp_path), split_bytes=50_000).collect()
    assert_same_rows(
        [
            (
                row.fields.get("page-id"),
                row.record_type,
                row.fields.get("refers-to-page-id"),
                row.payload.decode(),
            )
            for row in records
        ],
        [
            ("7", "revisit", "3", ""),
            *[("3", "response", None, page)] * 2,
            (None, "revisit", "3", ""),
            ("4", "response", None, ""),
            ("5", "response", None, ""),
            ("6", "response", None, long_page),
            (None, "response", None, embedded_record),
        ],
    )
    records_by_id = {row.fields["warc-record-id"]: row for row in records}
    for row in records:
        original_record = records_by_id[
            row.fields.get("warc-refers-to", row.fields["warc-record-id"])
        ]
        assert (
            row.fields["warc-payload-digest"]
            == f"sha1:{digest(original_record.payload)}"
        )
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20forged"} < {
        row.target_uri for row in records
    }
    if gzip_level:
        assert all(
            gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            for path in tmp_path.iterdir()
        )


def test_empty_input_round_trips(spark, documents, tmp_path):
    assert write_warc(documents([], PAGE_SCHEMA), f"{tmp_path}/new").collect() == []
    assert read_warc(spark, f"{tmp_path}/new").collect() == []


def test_job_returns_record_metadata_for_every_page(spark, table, tmp_path):
    rows = read_table_rows("sf0.01", "pages", "page_id", "url", "html")
    rows += [
        (-1, None, rows[5][2]),
        (10**12, "x", rows[5][2]),
        (1001, "y", None),
        (1002, "z", ""),
    ]
    table(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_page_ids = [], {}
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    ):
        record_fields = (
            ("response", None)
            if first_page_ids.setdefault(payload, page_id) == page_id
            else ("revisit", first_page_ids[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)
