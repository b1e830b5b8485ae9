"""Write and read a corpus as compressed token ids.

A token folder contains ``shard-NNNNNN.planes`` files (see ``planes``) and two Parquet tables. ``documents`` stores each
document's shard, offset within the shard and length. ``shards`` stores each shard's global token offset. It is
written last, so its absence indicates an incomplete write.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import aggregate
from tableferry.functions.sql import ident
from tableferry.llm.documents import text_bytes, get_column_type
from tableferry.llm.encoding import BroadcastEncoder
from tableferry.llm.planes import PlaneLayout, ShardReader, ShardWriter
from tableferry.llm.tasks import (
    map_columns,
    map_rows,
    create_output_folder,
    open_input,
    open_output,
    resolve_shared_path,
)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.planes"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    level: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    order_column: str | None = None,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the token ids in ascending document id order.

    No other special tokens are added. Null or empty text produces only ``end_id``. Null ids sort last, and rows with
    duplicate ids are all written, ordered by text hash. ``plane_bits`` is 8 for byte planes or 1 for bit planes.

    If set, ``order_column`` is the primary sort key; other columns are ignored. Each task writes one range partition
    as a shard, in batches that are size-limited or hold a single text. Empty input produces an empty index.
    ``folder`` must be new or empty, and accessible to all executors.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a block holds at least one id"
        )
    spark = docs.sparkSession
    folder, broadcast_encoder = resolve_shared_path(spark, folder), BroadcastEncoder(
        spark, tokenizer_path
    )
    create_output_folder(folder)

    def write_shard(batches: Iterator[list[list]]) -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = broadcast_encoder.local()
        shard = TaskContext.get().partitionId()
        eos = np.array([end_id], "<u4")
        id_bytes = (max(encoder.id_count - 1, end_id, 1).bit_length() + 7) // 8
        with open_output(shard_path(folder, shard)) as stream:
            writer = ShardWriter(
                stream, PlaneLayout(block_ids, id_bytes, plane_bits), level
            )
            for doc_ids, texts in chain([first_batch], batches):
                for doc_id, token_ids in zip(
                    doc_ids, encoder.encode(texts).ids_by_text()
                ):
                    yield doc_id, shard, writer.count, len(token_ids) + 1
                    writer.append(token_ids)
                    writer.append(eos)
            writer.finish()

    order_exprs = [f"{ident(order_column)} AS place"] if order_column else []
    texts = docs.selectExpr(
        *order_exprs, f"{ident(id_column)} AS id", f"{text_bytes(text_column)} AS text"
    )
    sort_keys = (
        *(texts[name].asc_nulls_last() for name in texts.columns[:-1]),
        "content",
    )
    texts = texts.selectExpr("*", "xxhash64(text) AS content")
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "text")
    )
    schema = f"id {get_column_type(texts, 'id')}, shard INT, shard_offset BIGINT, n_tokens BIGINT"
    index = map_columns(sorted_texts, write_shard, schema)
    index.write.parquet(f"{folder}/documents")
    shard_totals = aggregate(
        spark.read.parquet(f"{folder}/documents"),
        ["shard"],
        "sum(n_tokens) AS n_tokens",
    )
    shards = shard_totals.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
    )
    shards.write.parquet(f"{folder}/shards")


def read_tokens(
    spark: SparkSession, folder: str, *, packed: bool = False, id_column: str = "doc_id"
) -> DataFrame:
    """Read each document's id, global token offset (``start``), ``n_tokens`` and ``token_ids`` from a token folder.

    ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = resolve_shared_path(spark, folder)

    def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, documents in groupby(rows, itemgetter(0)):
            with open_input(shard_path(folder, shard)) as stream:
                reader = ShardReader(stream)
                for _, doc_id, offset, n_tokens, start in documents:
                    token_ids = reader.read(offset, offset + n_tokens)
                    yield doc_id, start, len(token_ids), (
                        token_ids.tobytes() if packed else token_ids.view("<i4")
                    )

    shards = spark.read.parquet(f"{folder}/shards").select("shard", "shard_start")
    index = spark.read.parquet(f"{folder}/documents").join(shards, "shard")
    index = index.selectExpr(
        "shard", "id", "shard_offset", "n_tokens", "shard_start + shard_offset AS start"
    )
    # Set the partition count explicitly: the index is far smaller than the token data, so its size is a poor guide.
    sorted_index = index.repartitionByRange(
        max(shards.count(), 1), "start"
    ).sortWithinPartitions("start")
    schema = f"{ident(id_column)} {get_column_type(index, 'id')}, start BIGINT, n_tokens BIGINT"
    return map_rows(
        sorted_index,
        read_shards,
        f"{schema}, token_ids {'BINARY' if packed else 'ARRAY<INT>'}",
    )
