"""Tokenization for retrieval and classification, with NFKC normalization, case folding and punctuation removal."""

import re
import string
import unicodedata

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1, general and East Asian punctuation, then kana and ideographs, which are written without spaces.
_UNSPACED = re.compile(r"[\u00a1-\u00bf\u2000-\u206f\u3000-\u30ff\u3400-\u9fff]")


def extract_terms(text: str) -> list[bytes]:
    """Return the normalized terms in order, as UTF-8 bytes. Each kana or ideograph is a separate term."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    segmented = _UNSPACED.sub(
        lambda match: f" {match[0]} " if match[0].isalpha() else " ", normalized
    )
    return segmented.encode().translate(_PUNCTUATION_TO_SPACE).split()
