import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import queries
from tableferry.llm.encoding import PieceEncoder, resolve_tokenizer_path
from tableferry.llm.planes import PlaneLayout, ShardReader, ShardWriter
from tableferry.llm.token_output import read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_FRAGMENTS, read_table_rows
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = resolve_tokenizer_path(request.param)
    return PieceEncoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_piece_encoder_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [
        ids.tolist()
        for ids in encoder.encode([text.encode() for text in texts]).ids_by_text()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def serialize_shard(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = io.BytesIO()
    writer = ShardWriter(stream, layout, 3)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("id_bytes", "count"), [(1, 0), (2, 99), (2, 100), (3, 1234), (4, 300)]
)
def test_shard_range_reads_match_written_ids(plane_bits, id_bytes, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 256**id_bytes, count, np.uint32)
    reader = ShardReader(
        io.BytesIO(serialize_shard(ids, PlaneLayout(100, id_bytes, plane_bits)))
    )
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_raises_on_truncated_or_corrupt_shard():
    shard = serialize_shard(
        np.random.default_rng(0).integers(0, 50_000, 500, np.uint32),
        PlaneLayout(100, 2, 8),
    )
    with pytest.raises(ValueError):
        ShardReader(io.BytesIO(shard[:-1]))
    # Flip one bit in the first frame to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        ShardReader(io.BytesIO(shard[:50] + bytes([shard[50] ^ 1]) + shard[51:])).read(
            0, 1
        )


@pytest.mark.parametrize(("plane_bits", "end_id"), [(1, 0), (8, 70_000)])
def test_edge_case_rows_round_trip_in_id_order(
    spark, documents, encode, tmp_path, plane_bits, end_id
):
    output_dir = f"file:{tmp_path}/token folder"
    write_tokens(
        documents(EDGE_CASE_ROWS),
        output_dir,
        resolve_tokenizer_path(),
        end_id=end_id,
        block_ids=1000,
        plane_bits=plane_bits,
    )
    actual = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
    expected = [(doc_id, [*encode(text), end_id]) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.token_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda key: (key is None, key)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    with pytest.raises(FileExistsError):
        write_tokens(documents(EDGE_CASE_ROWS), output_dir, resolve_tokenizer_path())


def test_empty_input_round_trips(spark, documents, tmp_path):
    write_tokens(documents([]), str(tmp_path), resolve_tokenizer_path())
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer(spark, encode):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows("sf0.01", "documents", "doc_id", "text")
    ):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(queries.token_shards(session, data_dir("sf0.01")), expected)
