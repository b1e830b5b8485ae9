"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance.

Fingerprints are deduplicated before the search, so searching any number of identical documents costs the same as
searching one. Null text and text without words get the fingerprint zero and are matched like any other text.
Cost is linear in text length. Other columns may have any name, and empty input produces empty output.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tableferry.frames import aggregate
from tableferry.functions.sql import ident
from tableferry.llm.components import find_component_roots, salted_lookup_join
from tableferry.llm.documents import (
    document_key,
    wrap_rows_with_key,
    text_bytes,
    get_column_type,
)
from tableferry.llm.tasks import map_rows
from tableferry.llm.vantage_tree import find_spanning_edges
from tableferry.session import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """The bits that are set in over half of the XXH64 hashes of the text's shingles, as a signed integer.

    A to Z are put in lower case. A shingle is ``shingle_words`` words joined by a space, or all words if there are
    fewer, and counts as often as it occurs.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 16-digit hex ``fingerprint`` and ``component_id``, its connected component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the group is null.
    """
    return _assign_groups(
        docs, shingle_words, max_distance, shard_size, id_column, text_column
    ).selectExpr(
        f"key.id AS {ident(id_column)}",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    groups_df = _assign_groups(
        docs, shingle_words, max_distance, shard_size, id_column, text_column
    )
    keyed_df = wrap_rows_with_key(
        docs, document_key(id_column, text_column)
    ).dropDuplicates(["key"])
    return keyed_df.join(groups_df.filter("key <> leader"), "key", "left_anti").select(
        "row.*"
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_size: int | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its group's canonical row."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, compute_fingerprint(text, shingle_words)) for key, text in rows)

    texts_df = docs.selectExpr(
        f"{document_key(id_column, text_column)} AS key",
        f"{text_bytes(text_column)} AS text",
    )
    fingerprints_df = materialize(
        map_rows(
            texts_df,
            fingerprint_partition,
            f"key {get_column_type(texts_df, 'key')}, fingerprint BIGINT",
        )
    )
    min_key_expr = "min(struct(key.id IS NULL AS unnamed, key)) AS earliest"
    distinct_df = materialize(aggregate(fingerprints_df, ["fingerprint"], min_key_expr))
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df, max_distance, shard_size)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").selectExpr(
        "fingerprint", "earliest", "coalesce(root, fingerprint) AS root"
    )
    leaders_df = salted_lookup_join(
        components_df,
        aggregate(components_df, ["root"], "min(earliest).key AS leader"),
        "root",
        "fingerprint",
    )
    return salted_lookup_join(
        fingerprints_df,
        leaders_df.select("fingerprint", "leader"),
        "fingerprint",
        "key",
    )
