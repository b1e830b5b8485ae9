"""Batch text encoding with a ``tokenizers`` vocabulary, tokenizing each distinct piece of text only once.

Byte-level BPE never merges across pre-token boundaries. Two positions are boundaries regardless of context: before the
last space or newline preceding a word, and between an ASCII letter and a punctuation mark. Texts are split there into
*pieces*, whose concatenated token ids are identical to those of the full text. Pieces that are still long, as in text
written without spaces, are also split after each run of letters or numbers. Tokenizers with any other pre-tokenization
or normalization receive each text as a single piece, which is slower but still exact.
"""

import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tableferry.llm.pretokens import WordSplitter
from tableferry.llm.tasks import open_input

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 48
_MAX_UNSPLIT_PIECE_LENGTH = 128
_PIECES_PER_CALL = 256

_BLANKS = b" \n"
_MARKS = b"!,.:;?"
# Possible leading bytes of a UTF-8 whitespace character.
_MAYBE_SPACE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated texts and their token ids. Each ``edges`` array holds n + 1 offsets delimiting n elements."""

    data: bytes
    ids: np.ndarray
    text_edges: np.ndarray
    byte_edges: np.ndarray
    token_edges: np.ndarray

    def ids_by_text(self) -> list[np.ndarray]:
        return [
            self.ids[start:stop]
            for start, stop in pairwise(self.token_edges[self.text_edges].tolist())
        ]

    def char_edges(self) -> np.ndarray:
        """Return the piece offsets in code points."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)
        return self.byte_edges - np.searchsorted(continuations, self.byte_edges)


class PieceEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        config = json.loads(definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self._can_cut = _splits_like_byte_level_bpe(config)
        self._word_starts = (
            set(range(256))
            - set(_MAYBE_SPACE)
            - {content[0] for content in added_tokens.values()}
        )
        byte_classes = (
            _BLANKS,
            self._word_starts,
            string.ascii_letters.encode(),
            _MARKS,
        )
        self._classes = bytes(
            sum((byte in members) << bit for bit, members in enumerate(byte_classes))
            for byte in range(256)
        )
        self._cache, self._splitter = {}, WordSplitter()
        self._within_added = {
            bytes(pair)
            for content in added_tokens.values()
            for pair in pairwise(content)
        }

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        byte_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_encodings = self._ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offset_buffer, ids = (
            pa.array(distinct_encodings, pa.large_binary())
            .take(pieces.indices)
            .buffers()
        )
        token_offsets = np.frombuffer(offset_buffer, np.int64, len(byte_offsets)) // 4
        ids = np.frombuffer(ids or b"", "<u4", token_offsets[-1])
        return EncodedBatch(
            data,
            ids,
            np.searchsorted(byte_offsets, text_offsets),
            byte_offsets,
            token_offsets,
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut and len(data) > 1:
            class_flags = np.frombuffer(data.translate(self._classes), np.uint8)
            is_blank, is_word_start, is_letter, is_punctuation = (
                class_flags & (1 << bit) != 0 for bit in range(4)
            )
            is_boundary[:-2] = is_blank[:-1] & is_word_start[1:]
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        long_pieces = (
            np.flatnonzero(np.diff(offsets) > _MAX_UNSPLIT_PIECE_LENGTH)
            if self._can_cut
            else ()
        )
        for i in long_pieces:
            ends = offsets[i] + self._splitter.run_ends(
                data[offsets[i] : offsets[i + 1]]
            )
            is_boundary[
                [
                    end
                    for end in ends.tolist()
                    if data[end - 1 : end + 1] not in self._within_added
                ]
            ] = True
        return np.flatnonzero(is_boundary) if len(long_pieces) else offsets

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._cache.get, pieces))
        new_encodings = self._encode_pieces(
            [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        )
        if len(self._cache) < _MAX_CACHED_PIECES:
            self._cache.update(
                item
                for item in new_encodings.items()
                if len(item[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
        return [
            new_encodings[piece] if ids is None else ids
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Return the packed token ids of each piece.

        Pieces that start with a space or newline followed by a word cannot merge with their neighbours, so many can
        be batched into one tokenizer call.
        """
        encodings = {}
        batchable = (
            piece
            for piece in pieces
            if len(piece) > 1 and piece[0] in _BLANKS and piece[1] in self._word_starts
        )
        for batch in batched(batchable if self._can_cut else (), _PIECES_PER_CALL):
            ids = self._encode_text(b"".join(batch))
            offsets = np.searchsorted(
                self._token_bytes[ids].cumsum(),
                np.cumsum([0, *map(len, batch)]),
                "right",
            )
            packed_ids = ids.tobytes()
            encodings.update(
                zip(
                    batch,
                    (
                        packed_ids[start:stop]
                        for start, stop in pairwise((4 * offsets).tolist())
                    ),
                )
            )
        encodings.update(
            {
                piece: self._encode_text(piece).tobytes()
                for piece in pieces
                if piece not in encodings
            }
        )
        return encodings

    def _encode_text(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            "<u4",
        )


def _splits_like_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    delimiter_bytes = {*_BLANKS, *_MARKS}
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or delimiter_bytes & set(token["content"].encode())
            for token in config["added_tokens"]
        )
    )


class BroadcastEncoder:
    """Broadcasts a vocabulary file. Each worker builds its encoder once and reuses the cache across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open_input(path) as stream:
            self._broadcast = spark.sparkContext.broadcast(
                {"definition": stream.read().decode()}
            )

    def local(self) -> PieceEncoder:
        state = self._broadcast.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"])
        return state["encoder"]
