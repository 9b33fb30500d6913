"""Near-duplicate detection using SimHash fingerprints indexed by segment popcounts.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping a bit changes
one coordinate by 1, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming
distance. A grid-based range join finds nearby points, and only their fingerprints are compared.

A single grid over all coordinates would give each cell far too many neighbours. Instead, several grids each use a
subset of the coordinates and a small radius, chosen so that every close pair is within the radius in at least one.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import find_connected_components, spanning_links
from orderloom.llm.tasks import apply_text_udf
from orderloom.operators.frames import stack_rows
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.folders import staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SEGMENT_BITS = 2
# Point-count thresholds at which using more, finer grids costs less than the comparisons it saves.
MANY_POINTS = 30_000_000
VERY_MANY_POINTS = 8_000_000_000
# Cells with more rows than this are split into tiles to spread the work across tasks.
CELL_ROWS = 1024


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the bits set in over half the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null text or text without words has fingerprint 0.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    return apply_text_udf(
        lambda texts: map(compute_simhash, texts.cast(pa.binary()).to_pylist()),
        "bigint",
        text,
    )


@dataclass(frozen=True)
class PopcountGrids:
    """Grids that co-locate every pair of points within ``max_distance``. The layout affects cost, not results.

    Coordinates are assigned round-robin to ``groups``. With few groups, each forms a grid, with radii chosen so that
    a close pair cannot exceed them all. If ``groups`` exceeds ``max_distance``, a close pair must match exactly in
    at least ``groups - max_distance`` groups, and each combination of that many forms a grid of radius 0.
    """

    max_distance: int = MAX_DISTANCE
    groups: int = 3
    segment_bits: int = SEGMENT_BITS

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16, 32)
            or self.max_distance < 0
            or self.groups < 2
        ):
            raise ValueError(
                "grids need segments of 2, 4, 8, 16 or 32 bits, a distance from 0, and two groups or more"
            )

    @classmethod
    def for_points(cls, num_points: int, max_distance: int) -> "PopcountGrids":
        """Choose a grid layout for the given number of points."""
        if num_points < MANY_POINTS:
            return cls(max_distance, max(2, max_distance // 2 + 1))
        return cls(
            max_distance, max_distance + (4 if num_points < VERY_MANY_POINTS else 6)
        )

    def embedded(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode segment popcounts in unary, so the Hamming distance of two codes is the points' Manhattan distance."""
        points = np.zeros_like(fingerprints)
        one = np.uint64(1)
        for shift in range(0, 64, self.segment_bits):
            popcount = np.bitwise_count(
                (fingerprints >> shift) & (2**self.segment_bits - 1)
            )
            points |= ((one << popcount) - one) << shift
        return points

    def close_pairs(self, rows: pa.Table) -> Iterator[np.ndarray]:
        """Yield batches of close fingerprint pairs. Expects complete, sorted tiles with ``is_visitor`` rows last."""
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        points = self.embedded(fingerprints)
        tile_offsets = _tile_boundaries(rows)
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))

        home_rows = np.flatnonzero(~rows["is_visitor"].to_numpy())
        offset = 1
        while len(home_rows := home_rows[home_rows + offset < tile_ends[home_rows]]):
            candidates = home_rows[
                np.bitwise_count(points[home_rows] ^ points[home_rows + offset])
                <= self.max_distance
            ]
            if len(candidates):
                pairs = fingerprints[[candidates, candidates + offset]]
                yield pairs[
                    :, np.bitwise_count(pairs[0] ^ pairs[1]) <= self.max_distance
                ].view(np.int64)
            offset += 1


def build_fingerprint_edges(
    points: DataFrame, grids: PopcountGrids, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Build ``left``/``right`` edges with the same connected components as all close pairs of distinct fingerprints.

    Oversized cells are hashed into buckets, and each pair of buckets forms a tile, so no pair of rows is missed.
    Tasks emit spanning trees instead of all pairs, which keeps a dense cluster's edge count linear in its size.
    """
    assignments = _assign_grid_cells(points, grids)
    cells = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / max_cell_rows).alias("shares")
    )
    with_counts = skew_aware_join(
        assignments, staged(cells.filter("shares > 1")), "cell", "left"
    ).fillna(1, ["shares"])
    bucket = F.pmod(F.xxhash64("fingerprint"), F.col("shares"))
    other_bucket = F.col("other_share")
    tile = F.least(bucket, other_bucket) * F.col("shares") + F.greatest(
        bucket, other_bucket
    )
    replicated = with_counts.withColumn(
        "other_share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    tiled = replicated.select("cell", tile.alias("tile"), "is_visitor", "fingerprint")
    sorted_tiles = tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "is_visitor"
    )

    def build_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return spanning_links(
            pairs
            for rows in _rebatch_by_tile(batches)
            for pairs in grids.close_pairs(rows)
        )

    return sorted_tiles.mapInArrow(build_partition_edges, "left bigint, right bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and the component id is the lowest
    non-null ``doc_id`` in the connected component. Duplicate rows are preserved, and other columns are ignored.
    Texts are read once and never shuffled, and identical fingerprints are deduplicated before the search.
    """
    fingerprints = staged(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    points = staged(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    grids = PopcountGrids.for_points(points.count(), max_distance)
    labels = find_connected_components(
        build_fingerprint_edges(points, grids)
    ).withColumnRenamed("node", "fingerprint")

    labelled = skew_aware_join(points, labels, "fingerprint", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    components = staged(
        labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = staged(
        skew_aware_join(labelled, components, "label", "inner").select(
            "fingerprint", "component_id"
        )
    )
    members = skew_aware_join(fingerprints, component_lookup, "fingerprint", "inner")
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group of near duplicates, preserving all columns.

    Rows with the same id and fingerprint are deduplicated to a single row. A row with a null id is kept only if
    every id in its group is null.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    flagged = groups.withColumn("leads", F.equal_null("doc_id", "component_id"))
    id_stats = flagged.groupBy(_null_safe_id_key()).agg(
        F.count("*").alias("rows"), F.bool_or("leads").alias("leads")
    )
    affected_ids = staged(id_stats.filter("rows > 1 OR NOT leads"))

    keyed_docs = docs.select(_null_safe_id_key(), F.struct("*").alias("row"))
    unaffected_docs = skew_aware_join(
        keyed_docs, affected_ids.select("id"), "id", "left_anti"
    ).select("row.*")
    ambiguous_ids = staged(affected_ids.filter("leads").select("id"))
    if ambiguous_ids.isEmpty():
        return unaffected_docs

    # When an id is not unique, use the fingerprint to identify the rows to keep.
    ambiguous_docs = skew_aware_join(keyed_docs, ambiguous_ids, "id", "inner")
    deduplicated = ambiguous_docs.withColumn(
        "fingerprint", fingerprint("row.text", shingle_words)
    )
    deduplicated = deduplicated.groupBy("id", "fingerprint").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    canonical_keys = (
        flagged.filter("leads").select(_null_safe_id_key(), "fingerprint").distinct()
    )
    return unaffected_docs.union(
        deduplicated.join(canonical_keys, ["id", "fingerprint"]).select("row.*")
    )


def _null_safe_id_key() -> Column:
    """Build a null-safe join key from ``doc_id``."""
    return F.concat_ws(":", F.isnull("doc_id").cast("int"), "doc_id").alias("id")


def _assign_grid_cells(points: DataFrame, grids: PopcountGrids) -> DataFrame:
    """Assign each ``fingerprint`` its home ``cell`` per grid, with ``is_visitor`` replicas in its forward neighbours."""
    popcounts = [
        F.bit_count(
            F.shiftrightunsigned("fingerprint", shift).bitwiseAND(
                2**grids.segment_bits - 1
            )
        ).cast("bigint")
        for shift in range(0, 64, grids.segment_bits)
    ]
    # Pack each group's coordinates as the digits of one integer, so a neighbouring cell is a fixed offset away.
    strides = [
        (grids.segment_bits + 2) ** axis
        for axis in range(len(popcounts[:: grids.groups]))
    ]
    group_keys = [
        sum(map(operator.mul, popcounts[i :: grids.groups], strides), F.lit(0))
        for i in range(grids.groups)
    ]

    cells = []
    for grid_id, group_ids in enumerate(
        combinations(range(grids.groups), max(1, grids.groups - grids.max_distance))
    ):
        for offset in _forward_neighbour_offsets(
            strides, radius=(grids.max_distance - grid_id) // grids.groups
        ):
            cell = F.xxhash64(
                F.lit(grid_id), *(F.col(f"group_{i}") + offset for i in group_ids)
            )
            cells.append({"cell": cell, "is_visitor": offset > 0})
    keyed_points = points.withColumns(
        {f"group_{i}": key for i, key in enumerate(group_keys)}
    )
    return keyed_points.select("fingerprint", stack_rows(cells))


def _forward_neighbour_offsets(strides: list[int], radius: int) -> list[int]:
    """Return the non-negative offsets of cells within a Manhattan radius. Negative offsets are covered by symmetry."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _tile_boundaries(rows: pa.Table) -> np.ndarray:
    """Return the start index of each tile, followed by the total row count."""
    is_boundary = (np.diff(rows["cell"].to_numpy()) != 0) | (
        np.diff(rows["tile"].to_numpy()) != 0
    )
    return np.r_[0, np.flatnonzero(is_boundary) + 1, len(rows)]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete tiles."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_boundaries(rows)[-2]
        pending = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)
