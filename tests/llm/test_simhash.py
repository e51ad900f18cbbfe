from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermart.llm import queries, simhash
from ordermart.llm.simhash import SimHashConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_text,
    sample_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_edges(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def brute_force_groups(rows):
    hashed_rows = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    components = reference_components(fingerprints, brute_force_edges(fingerprints, 2))
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (i for i, other in rows_with_id if other in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    )


def actual_groups(docs, config=SimHashConfig()):
    rows = simhash.near_duplicate_groups(docs, config).collect()
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def fingerprint_chains(spark):
    """Generate chains of fingerprints in which consecutive values differ by one to four bits."""
    rng, fingerprints = Random(0), {0, -1, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value - 2**63)
    return fingerprints, spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def test_sample_data_matches_reference(spark, medium_data):
    rows = queries.near_duplicate_documents(spark, medium_data).collect()
    expected = brute_force_groups(sample_rows(medium_data))
    assert set(rows) == {
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    }


@pytest.mark.parametrize(("radius", "cell_size"), [(2, 100), (2, 10_000), (3, 100)])
def test_tiled_components_match_brute_force(spark, as_if_large, radius, cell_size):
    fingerprints, fingerprints_df = fingerprint_chains(spark)
    config = SimHashConfig(radius=radius, tile_size=16, cell_size=cell_size)
    edges = simhash.build_fingerprint_edges(fingerprints_df, config).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, radius)
    )


def test_prunes_exactly_the_tile_pairs_with_distant_popcounts(spark):
    tiles = simhash.split_into_tiles(
        fingerprint_chains(spark)[1], SimHashConfig(tile_size=16)
    )
    rows = sorted(tiles.select("tile", "fewest", "most").collect())
    all_pairs = [(a, b) for a in rows for b in rows if a.tile <= b.tile]
    expected_pairs = {(a.tile, b.tile) for a, b in all_pairs if b.fewest - a.most <= 2}
    assert (
        set(row_multiset(simhash.find_candidate_tile_pairs(tiles, 2), "a", "b"))
        == expected_pairs
    )
    assert len(expected_pairs) < len(all_pairs) / 2


def test_deduplicates_large_clusters_of_exact_and_near_duplicates(spark, as_if_large):
    original = make_text(600, 0)
    texts = [make_text(40, 1)] * 100 + [
        f"{original} {make_text(2, n)}" for n in range(100)
    ]
    rows = list(enumerate(texts + [make_text(40, n) for n in range(2, 100)]))
    config = SimHashConfig(tile_size=8, cell_size=50)
    expected = brute_force_groups(rows)
    assert actual_groups(documents(spark, rows), config) == expected
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows), config)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        {(component_id,) for _, _, component_id in expected}
    )


def test_edge_case_rows(odd_docs, no_docs):
    assert actual_groups(odd_docs) == brute_force_groups(EDGE_CASE_ROWS)
    assert not actual_groups(no_docs)
