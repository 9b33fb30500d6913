"""Benchmark decontamination by approximate substring matching, using the q-gram lemma and banded alignment.

Documents and benchmark items are case-folded, and each run of non-alphanumeric characters is collapsed to one space.
A passage is any substring of an item that meets the minimum length.

If a passage of m characters occurs with at most k edits, then at least m - q + 1 - kq of its q-grams are intact,
and they lie on k + 1 adjacent diagonals of the alignment matrix. A window slides along overlapping bands of
diagonals, and wherever it contains that many shared q-grams, the first one seeds an alignment in both directions.
Any match of at least twice the minimum length has a half that also matches, which bounds the window and band sizes.
The filter has no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.characters import NormalizedTexts, normalize_texts, hash_ngrams
from orderloom.llm.tasks import (
    broadcast_model,
    expand_ranges,
    apply_text_udf,
    chunk_by_size,
    sanitize_text,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.folders import staged

# Larger benchmarks are indexed in blocks of about this many characters. Each block needs one scan of the documents.
BLOCK_CHARS = 4_000_000

MAX_SLOT_BITS = 23
HITS_AT_ONCE = 2**19
SEEDS_PER_BATCH = 2**13


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: at least ``passage_chars`` of an item, with at most ``error_rate`` edits per character.

    Shorter items must match in full. Items shorter than ``min_chars`` are skipped because they occur in clean text
    by chance.
    """

    passage_chars: int = 50
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        intact_counts = self.intact_grams(np.arange(self.min_chars, self.window + 1))
        if (
            self.min_chars > self.passage_chars
            or self.error_rate < 0
            or intact_counts.min() < 1
        ):
            raise ValueError(
                "every passage must keep a q-gram intact: lower q or the error rate, or raise min_chars"
            )

    @property
    def window(self) -> int:
        """The search window size. Every match contains a match of at most this length."""
        return 2 * self.passage_chars - 1

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(np.round(length * self.error_rate, 9)).astype(np.int64)

    def intact_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a passage of the given length shares with a match."""
        return length - self.q + 1 - self.edit_budget(length) * self.q


class PassageIndex:
    """A q-gram index over complete benchmark items, bucketed by the high bits of each q-gram's hash."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        texts = _normalize_for_matching(items)
        self.rule = rule
        self.codes = texts.codes
        self.item_nos = texts.text_numbers()
        self.original_offsets = (
            texts.places - texts.places[texts.starts[self.item_nos]] - 1
        ).astype(np.int32)
        self.starts = texts.starts[:-1] + 1
        self.ends = texts.starts[1:] - 1
        lengths = self.ends - self.starts
        self.shortest = np.minimum(lengths, rule.passage_chars)
        min_passage_grams = rule.intact_grams(
            np.arange(rule.passage_chars, rule.window + 1)
        ).min()
        self.needed = np.where(
            lengths > rule.passage_chars, min_passage_grams, rule.intact_grams(lengths)
        )
        self.least_needed = int(
            self.needed[lengths >= rule.min_chars].min(initial=min_passage_grams)
        )
        self.max_edits = int(rule.edit_budget(rule.window))

        _, positions = expand_ranges(
            self.starts, np.where(lengths >= rule.min_chars, lengths - rule.q + 1, 0)
        )
        hashes = hash_ngrams(self.codes, rule.q)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order].astype(np.int32)
        slot_bits = min(MAX_SLOT_BITS, len(hashes).bit_length() + 4)
        self.shift = 32 - slot_bits
        self.slot_starts = np.searchsorted(
            self.hashes >> self.shift, np.arange(2**slot_bits + 1)
        ).astype(np.int32)
        self.is_used = np.diff(self.slot_starts) > 0

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best match per item, as (item index, start in the item, edits, end in the text)."""
        normalized = _normalize_for_matching(texts.to_pylist())
        best_matches = [{} for _ in range(len(texts))]
        for seeds in self._seeds(normalized):
            for i in range(0, seeds.shape[1], SEEDS_PER_BATCH):
                for text_idx, item_idx, match in self._aligned(
                    normalized, *seeds[:, i : i + SEEDS_PER_BATCH]
                ):
                    best_matches[text_idx][item_idx] = min(
                        best_matches[text_idx].get(item_idx, match), match
                    )
        return [
            [
                (
                    item_idx,
                    self.original_offsets[start],
                    edits,
                    normalized.original_offset(text_idx, end - 1) + 1,
                )
                for item_idx, (edits, _, end, start) in sorted(matches.items())
            ]
            for text_idx, matches in enumerate(best_matches)
        ]

    def _seeds(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the text index, text position and item position of each q-gram that could be the first in a match."""
        hashes = hash_ngrams(texts.codes, self.rule.q)
        positions = np.flatnonzero(self.is_used.take(hashes >> self.shift))
        hashes = hashes[positions]
        slots = (hashes >> self.shift).astype(np.intp)
        slot_starts = self.slot_starts[slots]
        slot_sizes = self.slot_starts[slots + 1] - slot_starts

        for chunk in chunk_by_size(slot_sizes, HITS_AT_ONCE):
            last_pos = positions[chunk.stop - 1]
            rows = slice(
                chunk.start,
                np.searchsorted(
                    positions, last_pos + self.rule.window + self.max_edits
                ),
            )
            row, entry = expand_ranges(slot_starts[rows], slot_sizes[rows])
            hits = np.flatnonzero(self.hashes[entry] == hashes[rows][row])
            text_pos, item_pos = self._full_windows(
                positions[rows][row[hits]], self.places[entry[hits]]
            )

            # Extending a match backwards over equal characters adds no edits, so one seed per run is enough.
            text_idx = np.searchsorted(texts.starts, text_pos, "right") - 1
            is_at_start = (text_pos == texts.starts[text_idx]) | (
                item_pos == self.starts[self.item_nos[item_pos]]
            )
            is_run_start = is_at_start | (
                texts.codes[text_pos - 1] != self.codes[item_pos - 1]
            )
            yield np.stack([text_idx, text_pos, item_pos])[
                :, is_run_start & (text_pos <= last_pos)
            ]

    def _full_windows(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the q-gram hits that start a window with enough hits in their band to satisfy the q-gram lemma."""
        # Bands overlap by half, and half a band is wider than the drift of any alignment within the edit budget.
        band_bits = self.max_edits.bit_length() + 1
        pos_bits = (len(self.codes) + self.rule.window).bit_length()
        band_mask = 2**band_bits - 1
        pos_mask = 2**pos_bits - 1
        span = (self.rule.window - self.rule.q + 1) << band_bits
        candidates = []
        for offset in (len(self.codes), len(self.codes) + 2 ** (band_bits - 1)):
            diagonal = text_pos - item_pos + offset
            keys = np.sort(
                (diagonal >> band_bits << pos_bits | item_pos) << band_bits
                | diagonal & band_mask
            )
            end_keys = keys[self.least_needed - 1 :]
            start_idx = np.flatnonzero(end_keys - keys[: len(end_keys)] < span)
            start_keys = keys[start_idx]
            item_starts = start_keys >> band_bits & pos_mask
            end_idx = start_idx + self.needed[self.item_nos[item_starts]] - 1
            has_enough_hits = (end_idx < len(keys)) & (
                keys.take(end_idx, mode="clip") - start_keys < span
            )
            starts = (
                (
                    start_keys >> (band_bits + pos_bits) << band_bits
                    | start_keys & band_mask
                )
                - offset
                + item_starts
            )
            candidates.append((starts << pos_bits | item_starts)[has_enough_hits])
        pairs = np.sort(np.concatenate(candidates))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> pos_bits, pairs & pos_mask

    def _aligned(
        self,
        texts: NormalizedTexts,
        text_idx: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> Iterator:
        """Yield the text index, item index and best (edits, -length, text end, item start) for each matching seed."""
        item_idx = self.item_nos[item_pos]
        text_ends = texts.starts[text_idx + 1]
        item_ends = self.ends[item_idx]
        backward = (
            text_pos - 1,
            item_pos - 1,
            text_pos - texts.starts[text_idx],
            item_pos - self.starts[item_idx],
        )
        forward = (text_pos, item_pos, text_ends - text_pos, item_ends - item_pos)
        extents, drift = self._extended(
            texts, np.repeat([-1, 1], len(item_pos)), *np.hstack([backward, forward])
        )
        (left_extents, right_extents), drift = (
            np.hsplit(extents, 2),
            drift[:, len(item_pos) :],
        )

        # Try every split of the edits between the left and right extensions.
        seeds = np.flatnonzero(
            left_extents.max(axis=0) + right_extents.max(axis=0)
            >= self.shortest[item_idx]
        )
        edits, left_edits = np.tril_indices(self.max_edits + 1)
        right_edits = edits - left_edits
        lengths = (
            left_extents[:, seeds][left_edits] + right_extents[:, seeds][right_edits]
        ).T
        is_match = (lengths >= self.shortest[item_idx[seeds], None]) & (
            edits <= self.rule.edit_budget(lengths)
        )
        for i in np.flatnonzero(is_match.any(axis=1)):
            split = np.lexsort((-lengths[i], edits, ~is_match[i]))[0]
            seed = seeds[i]
            left_len = left_extents[left_edits[split], seeds[i]]
            right_len = right_extents[right_edits[split], seed]
            if right_len == self.rule.window and not edits[split]:
                item_suffix = self.codes[item_pos[seed] : item_ends[seed]]
                right_len = _common_prefix_length(
                    item_suffix, texts.codes[text_pos[seed] : text_ends[seed]]
                )
            end = min(
                text_pos[seed] + right_len + drift[right_edits[split], seed],
                text_ends[seed] - 1,
            )
            yield text_idx[seed], item_idx[seed], (
                edits[split],
                -(left_len + right_len),
                end,
                item_pos[seed] - left_len,
            )

    def _extended(
        self, texts: NormalizedTexts, *extensions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend banded alignments from fixed positions until they exceed ``max_edits`` or reach the window end.

        Each extension has a direction, a text position, an item position, and the remaining text and item lengths.
        For each edit count, return the number of item characters aligned and the drift (text minus item characters).
        """
        max_edits = self.max_edits
        count = len(extensions[0])
        extents, drift = np.zeros((2, max_edits + 2, count), np.int32)
        extensions = np.stack([np.arange(count), *extensions])

        def get_codes(offset: np.ndarray | int) -> np.ndarray:
            _, step, text_pos, _, text_remaining, _ = extensions
            return texts.codes.take(text_pos + step * offset, mode="clip") * (
                offset < text_remaining
            )

        # Store one edit matrix row per extension along axis 0, centred on the extension's starting diagonal.
        dtype = np.min_scalar_type(self.rule.window + 2 * max_edits + 2)
        desc_idx = np.arange(2 * max_edits, -1, -1).astype(dtype)[:, None]
        costs = (
            np.r_[np.full(max_edits, max_edits + 1), : max_edits + 1]
            .astype(dtype)[:, None]
            .repeat(count, axis=1)
        )
        window = np.vstack(
            [
                np.zeros((max_edits + 1, count), np.uint32),
                get_codes(np.arange(max_edits)[:, None]),
            ]
        )
        for row in range(self.rule.window):
            extension_idx, step, _, item_pos, _, item_remaining = extensions
            window[:-1], window[-1] = window[1:], get_codes(row + max_edits)
            prev, costs = costs, costs + (
                window != self.codes.take(item_pos + step * row, mode="clip")
            ).view(np.uint8)
            np.minimum(costs[:-1], prev[1:] + 1, out=costs[:-1])
            for gap in (2**bit for bit in range(max_edits.bit_length())):
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])

            edits = costs.min(axis=0)
            is_active = (edits <= max_edits) & (row < item_remaining)
            flat_idx = (
                np.where(is_active, edits, np.intp(max_edits + 1)) * count
                + extension_idx
            )
            extents.put(flat_idx, row + 1)
            drift.put(
                flat_idx,
                max_edits
                - ((costs == edits).view(np.uint8) * desc_idx)
                .max(axis=0)
                .astype(np.int32),
            )
            if not (num_active := np.count_nonzero(is_active)):
                break
            if 3 * num_active < 2 * len(extension_idx):
                extensions, costs, window = (
                    arr.compress(is_active, axis=1)
                    for arr in (extensions, costs, window)
                )
        return extents[:-1], drift[:-1]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) matched in the document's ``text``.

    The output has ``doc_id``, ``item_id``, and the ``item_start``, ``edits`` and ``text_end`` of the best passage,
    ranked by fewest edits and then greatest length. Null and empty texts never match, benchmark items are
    deduplicated, and other columns are ignored. Documents are not shuffled.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return union_all(
        [
            _find_block_matches(docs, items.filter(block_id == block), rule)
            for block in range(num_blocks)
        ]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows that share an id are evaluated independently."""
    keyed_docs = docs.select(
        F.struct("doc_id", F.xxhash64("text")).alias("doc_id"),
        "text",
        F.struct("*").alias("row"),
    )
    contaminated_keys = (
        find_benchmark_passages(keyed_docs, benchmark, rule).select("doc_id").distinct()
    )
    return keyed_docs.join(
        broadcast_if_small(staged(contaminated_keys)), "doc_id", "left_anti"
    ).select("row.*")


def _find_block_matches(
    docs: DataFrame, block: DataFrame, rule: MatchRule
) -> DataFrame:
    """Search all documents for one block of items, then destroy the broadcast index."""
    items = block.collect()
    item_ids = [item.item_id for item in items]
    broadcast_index = broadcast_model(
        docs.sparkSession, (item_ids, PassageIndex([item.text for item in items], rule))
    )

    def search(texts: pa.Array) -> list[list[tuple]]:
        ids, index = broadcast_index.value
        return [
            [(ids[item_idx], *match) for item_idx, *match in text_matches]
            for text_matches in index.search(texts)
        ]

    id_type = block.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<item_id: {id_type}, item_start: int, edits: int, text_end: int>"
    )
    search_results = docs.select(
        "doc_id", apply_text_udf(search, f"array<{match_type}>", "text").alias("found")
    )
    matches = staged(search_results.select("doc_id", F.inline("found")))
    broadcast_index.destroy()
    return matches


def _common_prefix_length(codes: np.ndarray, other: np.ndarray) -> int:
    return int(np.r_[codes[: len(other)] != other[: len(codes)], True].argmax())


def _normalize_for_matching(texts: Sequence[str]) -> NormalizedTexts:
    return normalize_texts(
        texts, lambda char: char.casefold() if char.isalnum() else " "
    )
