"""Tests that SimHash fingerprints and connected components match a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from orderloom.llm import components
from orderloom.llm.components import find_connected_components, spanning_links
from orderloom.llm.queries import simhash_groups
from orderloom.llm.simhash import (
    PopcountGrids,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.setdefault(left, {left}):
            merged = component_by_node[left] | component_by_node.get(right, {right})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }


def reference_components(rows):
    """Return the expected document ID, fingerprint and component ID for each row."""
    doc_fingerprints = [(row.doc_id, reference_fingerprint(row.text)) for row in rows]
    component_by_fp = {
        fp: component
        for component in connected_components(
            close_pairs({fp for _, fp in doc_fingerprints})
        )
        for fp in component
    }

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if doc_id is not None
                and fp in component_by_fp.get(fingerprint, {fingerprint})
            ),
            default=None,
        )

    return [
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in doc_fingerprints
    ]


def test_edge_case_fingerprints_and_components_match_reference(
    spark, awkward_documents
):
    assert_rows_equal(
        simhash_groups(spark, {"documents": awkward_documents}),
        reference_components(awkward_documents.collect()),
    )


def test_groups_near_duplicates_with_original(spark, given_documents):
    original = generate_text(3000, 7)
    near_duplicates = [
        (-i, f"{original} {suffix}")
        for i, suffix in enumerate(["", "one", "two more", "THE END"], 1)
    ]
    docs = given_documents.select("doc_id", "text").union(
        spark.createDataFrame(near_duplicates)
    )
    actual = simhash_groups(spark, {"documents": docs}).collect()
    assert_rows_equal(actual, reference_components(docs.collect()))
    assert {row.component_id for row in actual if row.doc_id < 0} == {-4}


@pytest.mark.parametrize(
    ("grids", "cell_rows"),
    [
        (PopcountGrids(), 1024),
        (PopcountGrids(), 16),
        (PopcountGrids(groups=2, segment_bits=4), 1024),
        (PopcountGrids.for_points(10**8, 4), 1024),
        (PopcountGrids.for_points(10**11, 4), 1024),
        (PopcountGrids(max_distance=3, segment_bits=8), 64),
        (PopcountGrids(max_distance=6, segment_bits=4), 1024),
        (PopcountGrids(max_distance=1), 1024),
    ],
)
def test_grids_preserve_connectivity_with_bounded_edge_count(spark, grids, cell_rows):
    rng = random.Random(1)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    neighbours = [
        flip_random_bits(centre, rng.randint(1, grids.max_distance + 1))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[-1], rng.randint(1, 4), bit_width=14)
        for _ in range(500)
    ]
    fingerprints = sorted(
        {
            np.uint64(value).view(np.int64).item()
            for value in centres + neighbours + dense_cluster
        }
    )

    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, grids, cell_rows).collect()
    assert connected_components(edges) == connected_components(
        close_pairs(fingerprints, grids.max_distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts():
    left, right = np.random.default_rng(1).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    popcounts = [
        np.bitwise_count(side.view(np.uint8)).reshape(-1, 8).astype(int)
        for side in (left, right)
    ]
    grids = PopcountGrids(segment_bits=8)
    distances = np.bitwise_count(grids.embedded(left) ^ grids.embedded(right))
    assert np.array_equal(distances, abs(popcounts[0] - popcounts[1]).sum(axis=1))
    assert (distances <= np.bitwise_count(left ^ right)).all()


def test_spanning_links_preserves_connectivity_when_edges_exceed_buffer(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
    pairs = np.random.default_rng(1).integers(-400, 400, size=(2, 400))
    edges = [
        tuple(edge.values())
        for batch in spanning_links(np.hsplit(pairs, 40))
        for edge in batch.to_pylist()
    ]
    assert connected_components(edges) == connected_components(pairs.T.tolist())


def test_long_chains_and_large_stars_become_one_component_each(spark):
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(-1, -i) for i in range(2, 500)]
        + [(700, 700), (800, 801)] * 2
    )
    labels = find_connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    ).collect()
    assert {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    } == connected_components(edges)


def test_deduplication_keeps_one_full_row_per_component(awkward_documents):
    rows = awkward_documents.collect()
    representatives = {
        (doc_id, fp): row
        for row, (doc_id, fp, component_id) in zip(rows, reference_components(rows))
        if doc_id == component_id
    }
    deduplicated = drop_near_duplicates(awkward_documents)
    assert deduplicated.columns == awkward_documents.columns
    assert_rows_equal(deduplicated, representatives.values())
