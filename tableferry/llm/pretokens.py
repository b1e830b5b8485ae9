"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE never merges across.

A word is a run of letters, numbers or other symbols with an optional leading space; an English contraction suffix;
or a run of whitespace, excluding its last character if another word follows.
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


class WordSplitter:
    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def edges(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each word in the concatenated UTF-8 texts in ``data``, plus the end offset."""
        char_offsets = np.flatnonzero(
            np.append(np.frombuffer(data, np.uint8) >> 6 != 2, True)
        )
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        classes = self._kinds_of(code_points)
        is_space = classes == _SPACE
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[np.searchsorted(char_offsets, text_offsets)] = True

        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return char_offsets[is_word_start]

    def run_ends(self, text: bytes) -> np.ndarray:
        """Return the byte offsets within ``text`` where letter or number runs end. These are always word boundaries."""
        char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 != 2)
        classes = self._kinds_of(
            np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        )
        return char_offsets[1:][
            (classes[1:] != classes[:-1])
            & ((classes[:-1] == _LETTER) | (classes[:-1] == _NUMBER))
        ]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Look up character classes. Cache misses use ``tokenizers``, whose Unicode version may not match Python's."""
        classes = self._kinds.take(code_points)
        if classes.all():
            return classes
        uncached = np.unique(code_points[classes == _UNSEEN])
        self._kinds[uncached] = _OTHER
        for char_class, pattern in _CLASSES.items():
            matched_chars = normalizers.Replace(
                Regex(f"[^{pattern}]"), ""
            ).normalize_str("".join(map(chr, uncached)))
            self._kinds[list(map(ord, matched_chars))] = char_class
        return self._kinds.take(code_points)
