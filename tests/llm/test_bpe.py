import json
import random
import sys
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tableferry.llm import bpe, queries
from tableferry.llm.encoding import resolve_tokenizer_path
from tableferry.llm.pretokens import WordSplitter
from tableferry.llm.speculation import SpeculativeEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan

BYTE_IDS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(Path(resolve_tokenizer_path()).read_bytes())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "'r", "e", "'d", "<|"])
            | st.text(max_size=4)
        )
    )
)
def test_batch_encoding_matches_tokenizers_library(codec, encode, fragments):
    texts = list(map("".join, fragments))
    ids, _, _ = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(encode, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_character_classes_match_tokenizers_library():
    text = "".join(
        chr(codepoint)
        for codepoint in range(0x32400)
        if not 0xD800 <= codepoint < 0xE000
    ) + chr(sys.maxunicode)
    words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    offsets = WordSplitter().edges(text.encode(), np.array([0, len(text.encode())]))
    assert np.diff(offsets).tolist() == [len(word) for word, _ in words]


@pytest.mark.parametrize("seed", range(12))
def test_falls_back_to_merges_only_when_greedy_tokenization_is_wrong(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        if (
            b"".join(
                pair := (rng.choice(tokens), rng.choice(tokens[:4]))[
                    :: rng.choice((1, -1))
                ]
            )
            not in tokens
        ):
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = BYTE_IDS | {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens[2:], 12), 256)
    }
    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    words += [bytes(rng.choices(b"ab", k=length)) for length in (64, 65, 200)]
    reachable_tokens = [
        token for token in tokens if apply_merges_sequentially(token, merges) == [token]
    ]

    def tokenize_greedily(word: bytes) -> list[bytes]:
        prefix = max(
            (token for token in reachable_tokens if word.startswith(token)),
            key=len,
            default=b"",
        )
        return [prefix, *tokenize_greedily(word[len(prefix) :])] if word else []

    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    token_ids, token_offsets, was_merged = SpeculativeEncoder(vocab, merges).encode(
        data, offsets
    )
    expected = [apply_merges_sequentially(word, merges) for word in words]
    assert [part.tolist() for part in np.split(token_ids, token_offsets[1:-1])] == [
        list(map(vocab.get, e)) for e in expected
    ]
    assert was_merged.tolist() == [
        tokenize_greedily(word) != parts for word, parts in zip(words, expected)
    ]


def test_encodes_very_long_texts_and_words(codec, encode, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_BYTES", 3000)
    long_word = "".join(random.Random(1).choices("etaoinshrdlu", k=100_000))
    texts = [long_word, "=" * 30_001, " " * 9_000 + "x", "語" * 9_000, "a \n" * 9_000]
    texts.append(f"{generate_text(1, 9_000)}<|endoftext|>" * 2)
    assert codec.encode([text.encode() for text in texts])[0].to_pylist() == list(
        map(encode, texts)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256)))
)
def test_decoding_arbitrary_ids_matches_tokenizers_library(codec, library, ids):
    expected = [library.decode(sequence, skip_special_tokens=False) for sequence in ids]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == expected


def test_edge_case_rows_round_trip_without_shuffle(documents, encode):
    encoded_df = bpe.encode_texts(documents(EDGE_CASE_ROWS), resolve_tokenizer_path())
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids"),
        [(doc_id, encode(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    decoded_df = bpe.decode_tokens(
        encoded_df.selectExpr("*", "1 AS text", "2 AS `a.b`"), resolve_tokenizer_path()
    )
    assert decoded_df.columns == ["doc_id", "n_words", "n_merged_words", "a.b", "text"]
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_null_and_unknown_ids_are_skipped(table):
    tokens_df = table(
        [(1, None), (2, []), (3, [None, -1, 64, 99_999])],
        "n INT, token_ids ARRAY<BIGINT>",
    )
    assert_same_rows(
        bpe.decode_tokens(tokens_df, resolve_tokenizer_path()),
        [(1, ""), (2, ""), (3, "a")],
    )


def test_handles_empty_input(documents):
    assert (
        bpe.decode_tokens(
            bpe.encode_texts(documents([]), resolve_tokenizer_path()),
            resolve_tokenizer_path(),
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers(documents):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(documents([]), resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="one merge"):
        SpeculativeEncoder(
            BYTE_IDS | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )


def test_encodes_special_tokens_as_plain_text_without_added_tokens(library):
    tokenizer_json = json.dumps(json.loads(library.to_str()) | {"added_tokens": []})
    ids, _, _ = bpe.Codec(tokenizer_json.encode()).encode([b"a<|endoftext|>"])
    assert ids.to_pylist() == [
        Tokenizer.from_str(tokenizer_json).encode("a<|endoftext|>").ids
    ]


def test_round_trip_job_digests_match_tokenizers_library(spark, encode):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_table_rows("sf0.01", "documents", "doc_id", "text")
        for ids in [encode(text)]
    ]
    actual = queries.bpe_round_trip(spark, data_dir("sf0.01")).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert (
        0
        < sum(row.n_merged_words for row in actual)
        < sum(row.n_words for row in actual) / 2
    )
