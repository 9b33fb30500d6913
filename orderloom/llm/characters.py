"""Vectorized text normalization and character n-gram hashing over a flat array of code points."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class NormalizedTexts:
    """Text ``i`` is stored as ``codes[starts[i]:starts[i + 1]]``, with a leading space and one after each word."""

    codes: np.ndarray
    starts: np.ndarray
    places: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each character belongs to."""
        return np.repeat(
            np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts)
        )

    def original_offset(self, text_index: int, position: int) -> int:
        """Map a position in ``codes`` to its offset in the original text, before normalization."""
        return int(self.places[position] - self.places[self.starts[text_index]]) - 1


def normalize_texts(
    texts: Sequence[str], normalize_char: Callable[[str], str]
) -> NormalizedTexts:
    """Map each character to the first character that ``normalize_char`` returns, then collapse repeated spaces."""
    raw_codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    starts = np.cumsum([0, *(len(text) + 2 for text in texts)])

    alphabet = np.flatnonzero(np.bincount(raw_codes))
    lookup_table = np.zeros(alphabet.max(initial=0) + 1, np.uint32)
    lookup_table[alphabet] = [ord(normalize_char(chr(code))[0]) for code in alphabet]
    codes = lookup_table[raw_codes]

    keep_mask = codes != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[starts[:-1]] = True
    source_offsets = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes[source_offsets], np.searchsorted(source_offsets, starts), source_offsets
    )


def hash_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram. The high bits are the best mixed."""
    hashes = np.zeros(max(0, len(codes) - ngram_size + 1), np.uint32)
    for offset in range(ngram_size):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes
