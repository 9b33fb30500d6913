"""Vocabulary and merge ranks for a byte-level BPE tokenizer."""

import base64
import heapq
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

UNICODE_NONCHARACTER = "\uffff"


@dataclass
class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority. Every single byte has a rank."""

    ranks: dict[bytes, int]
    pattern: str
    new_characters: re.Pattern

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Characters newer than tiktoken's Unicode tables are treated as unassigned."""
        if text.isascii() or not self.new_characters.search(text):
            return regex.findall(self.pattern, text, concurrent=False)
        masked = self.new_characters.sub(UNICODE_NONCHARACTER, text)
        return [
            text[slice(*match.span())] for match in regex.finditer(self.pattern, masked)
        ]

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Pending merges are kept in a heap to avoid quadratic time on very long words.
        """
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # Tokens are indexed by their start offset. ``ends`` is 0 at offsets where no token starts.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file of base64-encoded tokens and their ranks, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some byte")
    return Vocabulary(ranks, pattern, _unsupported_characters_pattern())


@cache
def _unsupported_characters_pattern() -> re.Pattern:
    """Build a pattern for characters that are assigned in the regex library but not in tiktoken's regex engine."""
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assigned_chars = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", all_chars))
    code_points = map(ord, probe.decode(probe.encode_ordinary(assigned_chars)))
    runs = [
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda entry: entry[1] - entry[0])
    ]
    char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # Check for a non-Latin character first, so most texts skip the large character class.
    return re.compile(f"[^\\x00-\u024f](?<=[{char_ranges}{UNICODE_NONCHARACTER}])")
