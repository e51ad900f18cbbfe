"""SimHash near-duplicate detection using exact, tiled fingerprint comparison.

Distinct fingerprints are sorted by popcount (number of set bits) and split into tiles. Each
pair of tiles is compared exhaustively with XOR and popcount, unless the gap between their
popcount ranges exceeds the radius. Tile pairs are the unit of work, which distributes large
near-duplicate clusters across tasks. Each pair emits a spanning forest instead of all its edges.

Tiling the whole corpus at once would be quadratic, so fingerprints are first hashed into cells
(buckets) of a fixed expected size, and each cell is tiled separately. No matches are lost:
fingerprints within the radius agree in at least one of ``radius + 1`` bit blocks, and each
fingerprint is assigned to the cell of every one of its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermart.llm import splitting
from ordermart.llm.rows import DOCUMENT_KEY, document_key, unnest_row, nest_row
from ordermart.llm.tasks import with_derived_columns, ship_library
from ordermart.operators.components import connected_components
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import join_null_safe, lookup, shuffle_partitions
from ordermart.operators.windows import add_global_row_number
from ordermart.sources.scratch import materialize

SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Number of tile rows compared at a time, chosen so the XOR results fit in the CPU cache.
_STRIP_SIZE = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length (``shingle_words``) and maximum Hamming distance for a match (``radius``).

    Tile and cell sizes only affect performance; they never change the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 1024
    cell_size: int = 16_384


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the signed 64-bit SimHash of the full ``text``.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting repeated
    shingles. ASCII letters are lowercased first. A text shorter than a shingle is treated as one
    shingle, and a null or blank text has fingerprint 0.
    """
    return with_derived_columns(
        docs,
        "text",
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its
    ids are null. Blank texts are matched like any other text. Rows with the same id are grouped
    by text only. Other columns are dropped.
    """
    hashed = with_fingerprints(docs.select("doc_id", "text"), config.shingle_words)
    grouped = _with_group_representatives(
        materialize(hashed.drop("text")), ["doc_id"], config
    )
    component = coalesce("leader.doc_id", "doc_id")
    return grouped.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by the smallest text digest. Rows with the same id
    and text are deduplicated to a single row.

    The set of keys to drop grows with the corpus, so it is never broadcast. At any input size,
    a shuffle hash join shuffles the texts once and avoids sorting them.
    """
    hashed = with_fingerprints(
        docs.select(*document_key(), "text"), config.shingle_words
    )
    grouped = _with_group_representatives(
        materialize(hashed.drop("text")), DOCUMENT_KEY, config
    )
    is_representative = expr(
        "leader.doc_id <=> doc_id AND leader.digest = digest"
    ).alias("leads")
    key_counts = (
        grouped.filter("leader IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, is_representative)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )

    nested = nest_row(docs, *document_key())
    deduplicated = join_null_safe(
        nested, duplicate_keys.hint("shuffle_hash"), DOCUMENT_KEY, "left_anti"
    )
    if not duplicate_keys.filter("leads").isEmpty():
        exact_duplicates = join_null_safe(
            nested, duplicate_keys.filter("leads"), DOCUMENT_KEY, "left_semi"
        )
        row_hash = xxhash64(col("row").cast("string"))
        deduplicated = deduplicated.union(
            first_per_key(exact_duplicates, DOCUMENT_KEY, [row_hash])
        )
    return unnest_row(deduplicated)


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that preserve match connectivity."""
    ship_library(fingerprints.sparkSession)
    tiles = split_into_tiles(fingerprints, config)
    pairs = find_candidate_tile_pairs(tiles, config.radius)
    for side in "ab":
        tile_fingerprints = tiles.selectExpr(
            "cell", f"tile AS {side}", f"fingerprints AS in_{side}"
        )
        pairs = pairs.join(tile_fingerprints, ["cell", side])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["in_a"], batch["in_b"]):
                a, b = (tile.values.to_numpy() for tile in pair)
                edges = _build_spanning_forest(_find_close_pairs(a, b, config.radius))
                if edges.size:
                    yield pa.record_batch(list(edges), ["a", "b"])

    repartitioned = pairs.repartition(
        shuffle_partitions(fingerprints.sparkSession), "cell", "a", "b"
    )
    return repartitioned.mapInArrow(compare_tiles, "a long, b long")


def split_into_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Tile the distinct fingerprints of each ``cell``, with popcount bounds ``fewest``/``most``."""
    num_blocks = config.radius + 1
    num_cells = max(math.ceil(num_blocks * fingerprints.count() / config.cell_size), 1)
    masks = np.array(
        [sum(1 << i for i in range(b, 64, num_blocks)) for b in range(num_blocks)],
        np.uint64,
    )
    cell_ids = (
        pmod(xxhash64(lit(block), col("fingerprint").bitwiseAND(mask)), lit(num_cells))
        for block, mask in enumerate(masks.view(np.int64).tolist())
    )
    bucketed = fingerprints.select(
        explode(array_distinct(array(*cell_ids))).alias("cell"),
        bit_count("fingerprint").alias("bits"),
        "fingerprint",
    )
    ranked = add_global_row_number(bucketed, bucketed.columns, "rank")
    tiles = ranked.groupBy(
        "cell", expr(f"(rank - 1) div {config.tile_size} AS tile")
    ).agg(
        F.min("bits").alias("fewest"),
        F.max("bits").alias("most"),
        collect_list("fingerprint").alias("fingerprints"),
    )
    return materialize(tiles)


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the tile pairs (``a``, ``b``) per ``cell`` whose popcount ranges allow a match.

    Tiles are numbered by ascending popcount, so a tile's candidates are a contiguous range that
    starts at the tile itself. The range end is looked up in a table of at most 65 entries per cell.
    """
    range_ends = tiles.groupBy("cell", "fewest").agg(F.max("tile").alias("tile"))
    ends_by_cell = range_ends.groupBy("cell").agg(
        collect_list(struct("fewest", "tile")).alias("ends")
    )
    last_tile = (
        f"array_max(filter(ends, other -> other.fewest <= most + {radius}).tile)"
    )
    tile_bounds = tiles.select("cell", "tile", "most").join(ends_by_cell, "cell")
    return tile_bounds.selectExpr(
        "cell", "tile AS a", f"explode(sequence(tile, {last_tile})) AS b"
    )


def _with_group_representatives(
    hashed: DataFrame, key_cols: list[str], config: SimHashConfig
) -> DataFrame:
    """Add ``leader``, the smallest key in each row's group, or null for single-row groups."""
    sort_key = struct(isnull("doc_id").alias("no_id"), *key_cols)
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), expr("count(*) AS n")
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints.select("fingerprint"), config)
    )
    duplicates = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    joined = lookup(duplicates, representatives, ["component"], spread_by="fingerprint")
    representative_by_fingerprint = materialize(joined.select("fingerprint", "leader"))
    return lookup(
        hashed, representative_by_fingerprint, ["fingerprint"], spread_by="doc_id"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = splitting.words(pc.ascii_lower(texts))
    word_bytes, offsets = splitting.flatten_bytes(words.values)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))

    positions = np.arange(len(words.rows))
    text_ends = words.bounds[1:][words.rows]
    starts = positions[
        (positions + shingle_words <= text_ends)
        | (positions == words.bounds[words.rows])
    ]
    ends = np.minimum(starts + shingle_words, text_ends[starts])
    spans = zip(offsets[starts].data, (offsets[ends] - 1).data)
    hashes = np.fromiter(
        (xxh64_intdigest(joined_words[a:b], SEED) for a, b in spans), "<u8", len(starts)
    )

    rows = words.rows[starts]
    bit_counts = [
        np.bincount(rows << 8 | byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _find_close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of the pairs from ``a`` and ``b`` within Hamming distance ``radius``."""
    matches = []
    for start in range(0, len(a), _STRIP_SIZE):
        differences = (a[start : start + _STRIP_SIZE, None] ^ b).view(np.uint64)
        matches.append(
            start * len(b) + np.flatnonzero(np.bitwise_count(differences) <= radius)
        )
    a_indices, b_indices = np.divmod(np.concatenate(matches), len(b))
    return np.stack([a[a_indices], b[b_indices]])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root fingerprint to the smallest one in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    a, b = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
