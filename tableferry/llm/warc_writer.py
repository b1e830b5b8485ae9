"""Write web pages to WARC files, deduplicating identical payloads."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident
from tableferry.llm.documents import text_bytes
from tableferry.llm.tasks import (
    map_rows,
    create_output_folder,
    open_output,
    resolve_shared_path,
)
from tableferry.llm.warc_records import GZIP_FORMAT, format_record, sha1_base32
from tableferry.session import materialize

# WARC extension fields: the page id, the id of the page a revisit refers to, and the full payload size.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
PAYLOAD_LENGTH_FIELD = "Payload-Length"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return the ``path``, ``records`` and ``bytes`` of each archive.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a response record and the others become
    revisit records that refer to it. Rows tied for the smallest id are all responses, and null ids sort last. A page
    without a URL gets the target URI ``about:blank``.

    Each record is a separate gzip member unless ``gzip_level`` is None. Each task writes one archive. ``folder``
    must be new or empty, and shared by all executors. Records are dated ``captured_at``, which defaults to now. Pages
    are never split across records. Other columns are ignored, and empty input produces no archive.
    """
    folder = resolve_shared_path(pages.sparkSession, folder)
    create_output_folder(folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
        record_count = size = 0
        with open_output(path) as stream:
            for row in chain([first_row], rows):
                record = _format_page_record(*row, warc_date)
                size += stream.write(
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, GZIP_FORMAT)
                )
                record_count += 1
        yield path, record_count, size

    payloads = pages.selectExpr(
        f"{ident(id_column)} AS id",
        f"{text_bytes(url_column)} AS url",
        f"{text_bytes(html_column)} AS payload",
    )
    # Deduplicate on SHA-256. The archive's payload digest is SHA-1, which is vulnerable to collision attacks.
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    groups = aggregate(
        payloads.filter(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        "count(*) AS copies",
        "min(IF(id IS NULL, NULL, struct(id, url))) AS original",
    )
    joined = lookup_join(
        payloads, materialize(groups.filter("copies > 1").drop("copies")), ["content"]
    ).selectExpr("*", "IF(id <=> original.id, NULL, original) AS earlier")
    refers_to_exprs = "string(earlier.id) AS earlier_id", "earlier.url AS earlier_url"
    records = joined.selectExpr("string(id)", "url", "payload", *refers_to_exprs)
    return materialize(
        map_rows(records, write_archive, "path STRING, records BIGINT, bytes BIGINT")
    )


def _format_page_record(
    page_id: str | None,
    url: bytes,
    payload: bytes,
    original_id: str | None,
    original_url: bytes | None,
    warc_date: str,
) -> bytes:
    digest = sha1_base32(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: None if page_id is None else quote(page_id),
        PAYLOAD_LENGTH_FIELD: len(payload),
    }
    if original_id is None:
        return format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original_id, original_url, digest, warc_date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
        "WARC-Refers-To-Date": warc_date,
        REFERS_TO_PAGE_FIELD: quote(original_id),
    }
    return format_record(fields | revisit_fields, http_headers)


def _encode_target_uri(url: bytes) -> str:
    """Percent-encode characters not allowed in a URI, since a line break would terminate the header field."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.UUID(bytes=hashlib.sha256(repr(key_parts).encode()).digest()[:16], version=4).urn}>"
