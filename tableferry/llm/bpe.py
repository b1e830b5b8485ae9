"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Both run in a single pass without a shuffle. Each batch is split into words, and words missing from the worker's cache
are encoded by ``speculation``. Any plain byte-level BPE ``tokenizers`` file is supported; others are rejected.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.functions.sql import ident
from tableferry.llm.documents import text_bytes, get_column_type
from tableferry.llm.pretokens import WordSplitter
from tableferry.llm.speculation import SpeculativeEncoder
from tableferry.llm.tasks import (
    BATCH_BYTES,
    WorkerCache,
    open_input,
    split_batches,
    values,
)

MAX_TOKENIZER_BYTES = 64 << 20

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Vocabularies represent printable bytes as themselves and all other bytes as code points starting at 256.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code_point): byte
    for code_point, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
}
# There is always a word boundary between these two bytes, regardless of context.
_SAFE_BOUNDARY = re.compile(rb"[!-~][ \n]")


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning its ID, ``token_ids``, ``n_words`` and ``n_merged_words`` (speculation misses).

    No tokens are added, truncated or padded; special tokens in the text map to their IDs. Null and empty texts yield
    no tokens. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
    Very long texts are processed in chunks; a speculation miss on a very long word takes O(n log n) time.
    """
    codec = _broadcast_codec(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.selectExpr(
        f"{ident(id_column)} AS id", f"{text_bytes(text_column)} AS text"
    )
    schema = StructType.fromDDL(
        f"id {get_column_type(texts_df, 'id')}, token_ids ARRAY<INT>, n_words LONG, n_merged_words LONG"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["id"], *codec.local().encode(values(batch["text"]))],
                schema.names,
            )

    return texts_df.mapInArrow(encode_batches, schema).toDF(
        id_column, *schema.names[1:]
    )


def decode_tokens(
    encoded_df: DataFrame,
    tokenizer_path: str,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's token IDs with the decoded text, overwriting any existing ``text_column``.

    Special tokens are included in the text. Null and unknown IDs are skipped, invalid UTF-8 becomes U+FFFD, and a null
    or empty array decodes to an empty string. Empty input yields no rows.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)
    other_columns = [
        name for name in encoded_df.columns if name not in (ids_column, text_column)
    ]
    df = encoded_df.selectExpr(
        *map(ident, other_columns),
        f"CAST({ident(ids_column)} AS ARRAY<INT>) AS {ident(text_column)}",
    )
    schema = StructType([*df.schema[:-1], StructField(text_column, StringType())])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *passthrough_columns, ids = batch.columns
            yield pa.record_batch(
                [*passthrough_columns, codec.local().decode(ids)], schema.names
            )

    # Use positional names because PySpark treats a dot in a column name as nested field access.
    return df.toDF(*(f"column_{index}" for index in range(len(schema)))).mapInArrow(
        decode_batches, schema
    )


def _broadcast_codec(spark: SparkSession, path: str) -> WorkerCache:
    with open_input(path) as stream:
        definition = stream.read(MAX_TOKENIZER_BYTES + 1)
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    Codec(definition)
    return WorkerCache(spark, definition, Codec)


class Codec:
    """A tokenizer instance that is reused across batches on one worker."""

    def __init__(self, definition: bytes):
        settings = json.loads(definition)
        if not _is_plain_byte_level_bpe(settings):
            raise ValueError(
                "only byte-level BPE without normalizer, prefix space or dropout is supported"
            )
        self._model = settings["model"]
        self._splitter = WordSplitter()
        self._remembered = {}
        self._added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len)[::-1])) or b"\\A(?!)"
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[pa.ListArray, pa.Array, pa.Array]:
        """Return each text's token IDs, word count, and number of words that fell back to exact BPE merging."""
        ids = [np.zeros(0, np.int32)]
        totals = np.zeros((len(texts), 3), np.int64)
        for batch in self._steps(texts):
            text_indices, chunks, added_ids = zip(*batch)
            plain_ids, counts = self._encode_plain(chunks)
            has_added = np.array(added_ids) >= 0
            ids.append(
                np.insert(
                    plain_ids,
                    counts[:, 0].cumsum()[has_added],
                    np.array(added_ids)[has_added],
                )
            )
            counts[:, 0] += has_added
            np.add.at(totals, list(text_indices), counts)
        n_tokens, n_words, n_merged = totals.T
        offsets = pa.array(np.append(0, n_tokens.cumsum()), pa.int32())
        return (
            pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
            pa.array(n_words),
            pa.array(n_merged),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.minimum(flat_ids.view(np.uint32), unknown_id)
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in values(joined)], pa.string()
        )

    def _steps(self, texts: Sequence[bytes]) -> Iterator[list[tuple[int, bytes, int]]]:
        """Yield size-bounded batches of (text index, chunk, ID of the following added token or -1)."""
        batch, size = [], 0
        for text_index, text in enumerate(texts):
            for chunk, added_id in self._slices(text):
                batch.append((text_index, chunk, added_id))
                if (size := size + len(chunk)) >= BATCH_BYTES:
                    yield batch
                    batch, size = [], 0
        if batch:
            yield batch

    def _slices(self, text: bytes) -> Iterator[tuple[bytes, int]]:
        start = 0
        added_matches = [
            (match.start(), match[0]) for match in self._added_pattern.finditer(text)
        ]
        for stop, added_token in [*added_matches, (len(text), b"")]:
            while boundary := _SAFE_BOUNDARY.search(text, start + BATCH_BYTES, stop):
                yield text[start : boundary.start() + 1], -1
                start = boundary.start() + 1
            yield text[start:stop], self._added.get(added_token, -1)
            start = stop + len(added_token)

    def _encode_plain(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that contain no added tokens. Return the IDs and per-text token, word and merged-word counts."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._splitter.edges(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        packed_dictionary = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offsets, packed = (
            pa.array(packed_dictionary, pa.large_binary()).take(words.indices).buffers()
        )
        first_words = np.searchsorted(word_offsets, text_offsets)
        first_tokens = (
            np.frombuffer(offsets, np.int64, len(word_offsets))[first_words] // 4
        )
        ids = np.frombuffer(packed or b"", np.int32, first_tokens[-1]).copy()
        merged_indices = np.flatnonzero(ids < 0)
        ids[merged_indices] = ~ids[merged_indices]
        return (
            ids,
            np.diff(
                [
                    first_tokens,
                    first_words,
                    np.searchsorted(merged_indices, first_tokens),
                ]
            ).T,
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Pack each word's IDs as int32. The first ID is bitwise inverted if the word needed exact BPE merging."""
        packed = list(map(self._remembered.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        data = np.frombuffer(b"".join(uncached_words), np.uint8)
        offsets = np.cumsum([0, *map(len, uncached_words)])
        ids, token_offsets, merged = self._encoder.encode(data, offsets)
        ids[token_offsets[:-1][merged]] ^= -1
        encoded = ids.astype(np.int32).tobytes()
        has_capacity = len(self._remembered) < _MAX_CACHED_WORDS
        for index, word, (start, stop) in zip(
            miss_indices, uncached_words, pairwise((4 * token_offsets).tolist())
        ):
            packed[index] = encoded[start:stop]
            if has_capacity and len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._remembered[word] = packed[index]
        return packed

    @cached_property
    def _encoder(self) -> SpeculativeEncoder:
        token_bytes = {token: _token_to_bytes(token) for token in self._model["vocab"]}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in self._model["merges"]
        )
        ids = {
            token_bytes[token]: token_id
            for token, token_id in self._model["vocab"].items()
            if _CHAR_TO_BYTE.keys() >= set(token)
        }
        return SpeculativeEncoder(
            ids, [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
        tokens = {token_id: token for token, token_id in self._model["vocab"].items()}
        tokens |= {token_id: token.decode() for token, token_id in self._added.items()}
        return pa.array(
            [
                _token_to_bytes(tokens.get(token_id, ""))
                for token_id in range(max(tokens) + 2)
            ],
            pa.binary(),
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    decoder = settings["decoder"] or {}
    model = settings["model"]
    return (
        not settings["normalizer"]
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in settings["added_tokens"]
        )
        and len({token["normalized"] for token in settings["added_tokens"]}) <= 1
    )
