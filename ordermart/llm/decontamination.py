"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

A seed hashes the terms at a mask's 1 positions and skips those at its 0 positions, so it is
unaffected by substitutions there (Ma, Tromp and Li, "PatternHunter", 2002). The masks form a
lossless family: for any allowed set of substitutions in a window, at least one seed still matches.

1. Hash every position of every document, and keep short excerpts around the seeds that pass
   a size-bounded Bloom filter built from the benchmark's seeds.
2. Join those seeds to the benchmark's seeds to align excerpts with items.
3. Verify each alignment term by term.

Only candidate text is shuffled, and exact duplicates are verified once. A benchmark too large for
the Bloom filter produces more false-positive candidates but the same result. Joins are salted to
handle skew from hot keys: items quoted by many texts, and texts with many duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
)

from ordermart.llm.rows import unnest_row, nest_row
from ordermart.llm.splitting import HASH_BASE, Terms
from ordermart.llm.tasks import with_derived_columns
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize

# Maximum number of seed positions per excerpt, regardless of the overlap's length.
_EXCERPT_POSITIONS = 64
# Bloom filter parameters: the shifts that derive a seed's bit indices, and the bits per seed.
_PROBE_SHIFTS = (0, 17, 34)
_BITS_PER_SEED = 256

SeedFilter = Callable[[np.ndarray], np.ndarray]

_EXCERPTS_SCHEMA = """digest binary, n_terms int, excerpts array<struct<
    first int, terms array<long>, starts array<int>, ends array<int>,
    seeds array<struct<seed long, place int>>>>"""
_MATCH_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("places", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive terms with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. Items shorter than the window must match over their full
    length, with proportionally fewer substitutions. Items with fewer than ``shortest_item`` terms
    are skipped because they could match by chance. Masks that could miss an overlap raise
    ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1011111", "1111101", "11100111")
    max_bitmap_bytes: int = 64 * 1024**2

    def __post_init__(self):
        for length in range(self.shortest_item, self.window + 1):
            seeds = [
                {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(range(length), self.allowed(length)):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    raise ValueError(
                        f"The masks miss {length} terms changed at {mismatches}"
                    )

    def allowed(self, length: int) -> int:
        return self.substitutions * length // self.window


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the item's term count (``item_terms``), the number of
    terms matched (``matched_terms``), and the code point range covering all matches (``start``
    inclusive, ``end`` exclusive). Null and empty texts never match. Benchmark items are
    deduplicated, but documents are not. Null IDs are preserved, and other columns are ignored.
    """
    doc_digests, overlaps = _search_corpus(docs, benchmark, config)
    joined = lookup(
        doc_digests.filter("digest IS NOT NULL"), overlaps, ["digest"], spread_by="lot"
    )
    return joined.filter("matched_terms IS NOT NULL").drop("digest", "lot")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the overlap count ``n_items`` for each input row.

    The remaining :func:`find_overlaps` columns describe the largest overlap, with ties broken by
    smallest ``item_id``. If there is no overlap, ``matched_terms`` is 0 and the rest are null.
    """
    doc_digests, overlaps = _search_corpus(docs, benchmark, config)
    detail_cols = [name for name in overlaps.columns if name != "digest"]
    top_overlap = F.min(struct((-col("matched_terms")).alias("order"), *detail_cols))
    by_digest = overlaps.groupBy("digest").agg(
        count("*").alias("n_items"), top_overlap.alias("top")
    )
    candidates = doc_digests.filter("digest IS NOT NULL")
    non_candidates = doc_digests.filter("digest IS NULL")
    joined = lookup(candidates, materialize(by_digest), ["digest"], spread_by="lot")
    flagged = joined.unionByName(non_candidates, allowMissingColumns=True).selectExpr(
        "doc_id",
        "top IS NOT NULL AS contaminated",
        "n_items",
        *(f"top.{n}" for n in detail_cols),
    )
    return flagged.fillna({"n_items": 0, "matched_terms": 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, with all columns unchanged.

    The corpus is scanned twice: once to select candidates for verification, and once to pass
    the remaining rows through. The full corpus is never copied or shuffled, regardless of size.
    """
    items, seed_filter = _build_benchmark_index(benchmark, config)
    annotated = _with_excerpts(nest_row(docs, "text"), config, seed_filter)
    candidates = _with_stable_id(annotated.filter("digest IS NOT NULL"), "lot")
    overlap_counts = materialize(
        _find_verified_overlaps(candidates, items, config).groupBy("digest").count()
    )
    false_positives = lookup(
        candidates, overlap_counts, ["digest"], spread_by="lot"
    ).filter("count IS NULL")
    return unnest_row(annotated.filter("digest IS NULL")).union(
        unnest_row(false_positives)
    )


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each ``doc_id`` with its ``digest`` (null for non-candidates), and the overlaps."""
    items, seed_filter = _build_benchmark_index(benchmark, config)
    annotated = _with_stable_id(
        _with_excerpts(docs.select("doc_id", "text"), config, seed_filter), "lot"
    )
    candidates = annotated.filter("digest IS NOT NULL")
    return annotated.select("doc_id", "digest", "lot"), _find_verified_overlaps(
        candidates, items, config
    )


def _build_benchmark_index(
    benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, SeedFilter]:
    """Return the benchmark item excerpts and a Bloom filter over their seeds."""
    items = _with_excerpts(benchmark.select("item_id", "text").distinct(), config, None)
    items = _explode_excerpts(
        items.filter(col("n_terms") >= config.shortest_item), "item_id"
    )
    return items, _build_seed_filter(
        items.selectExpr("inline(seeds)"), config.max_bitmap_bytes
    )


def _find_verified_overlaps(
    candidates: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return verified overlaps, aggregated by candidate text ``digest`` and benchmark item."""
    item_seeds = items.selectExpr(
        "excerpt AS item_excerpt", "inline(seeds) AS (seed, item_place)"
    )
    candidate_excerpts = candidates.select("digest", "n_terms", "excerpts")
    excerpts = _explode_excerpts(
        first_per_key(candidate_excerpts, ["digest"], ["n_terms"]), "digest"
    )

    doc_seeds = excerpts.selectExpr("excerpt", "inline(seeds)")
    alignments = materialize(
        lookup(doc_seeds, materialize(item_seeds), ["seed"], spread_by="excerpt")
        .filter("item_excerpt IS NOT NULL")
        .selectExpr("excerpt", "item_excerpt", "place - item_place AS shift")
        .distinct()
    )
    doc_excerpts = excerpts.selectExpr(
        "excerpt", "digest", "struct(terms, starts, ends) AS doc"
    )
    item_excerpts = items.selectExpr(
        "excerpt AS item_excerpt", "item_id", "struct(terms, first, n_terms) AS item"
    )
    doc_alignments = alignments.join(doc_excerpts.hint("shuffle_hash"), "excerpt")
    aligned_pairs = lookup(
        doc_alignments, item_excerpts, ["item_excerpt"], spread_by="excerpt"
    )

    @arrow_udf("start long, end long, places array<int>")
    def verify_alignments(
        docs: pa.Array, items: pa.Array, shifts: pa.Array
    ) -> pa.Array:
        rows = zip(docs, items, shifts.to_pylist())
        return pa.array([_verify_alignment(*row, config) for row in rows], _MATCH_TYPE)

    match = inline(array(verify_alignments("doc", "item", "shift")))
    matches = aligned_pairs.select(
        "digest", "item_id", col("item.n_terms").alias("item_terms"), match
    )
    overlaps = (
        matches.filter("start IS NOT NULL")
        .groupBy("digest", "item_id", "item_terms")
        .agg(
            expr("size(array_distinct(flatten(collect_set(places)))) AS matched_terms"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    return materialize(overlaps)


def _build_seed_filter(seeds: DataFrame, max_bytes: int) -> SeedFilter:
    """Build a Bloom filter function that returns the indices of hashes that may be in ``seeds``."""
    n_bits = 1 << max(
        min(_BITS_PER_SEED * seeds.count(), 8 * max_bytes).bit_length() - 1, 6
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(expr("bit div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = seeds.sparkSession.sparkContext.broadcast(bitmap)

    def filter_seeds(hashes: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes >> np.uint64(shift)).view(np.int64) & n_bits - 1
            hits = np.flatnonzero(
                broadcast_bitmap.value.take(bit >> 6) >> (bit & 63) & 1
            )
            positions, hashes = positions[hits], hashes[hits]
        return positions

    return filter_seeds


def _with_excerpts(
    df: DataFrame, config: OverlapConfig, seed_filter: SeedFilter | None
) -> DataFrame:
    """Replace ``text`` with excerpts around its seeds, restricted by ``seed_filter`` if given.

    Rows with at least one excerpt also get a SHA-256 ``digest`` of their text.
    """

    def extract_excerpts(texts: pa.Array) -> list:
        terms = Terms(texts.to_pylist())
        hashes = terms.hashes()
        positions, seeds = _compute_spaced_seeds(
            hashes, terms.rows, config.masks, seed_filter
        )
        row_indices = terms.rows[positions]
        chunk_starts = (
            positions - (positions - terms.bounds[row_indices]) % _EXCERPT_POSITIONS
        )
        excerpts = [[] for _ in range(len(texts))]
        for lo, hi in pairwise(
            [*np.unique(chunk_starts, return_index=True)[1], len(positions)]
        ):
            row = row_indices[lo]
            start = max(positions[lo] - config.window, terms.bounds[row])
            context = slice(
                start, min(positions[hi - 1] + config.window, terms.bounds[row + 1])
            )
            excerpt = {
                "first": start - terms.bounds[row],
                "terms": hashes[context].view(np.int64),
                "starts": terms.starts[context].astype(np.int32),
                "ends": terms.ends[context].astype(np.int32),
                "seeds": list(
                    zip(seeds[lo:hi].tolist(), (positions[lo:hi] - start).tolist())
                ),
            }
            excerpts[row].append(excerpt)
        digests = [
            sha256(text.as_buffer()).digest() if text_excerpts else None
            for text, text_excerpts in zip(texts, excerpts)
        ]
        return [digests, np.diff(terms.bounds), excerpts]

    return with_derived_columns(df, "text", extract_excerpts, _EXCERPTS_SCHEMA).drop(
        "text"
    )


def _explode_excerpts(df: DataFrame, key_col: str) -> DataFrame:
    return _with_stable_id(df.select(key_col, "n_terms", inline("excerpts")), "excerpt")


def _with_stable_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID and materialize the result so that retries cannot change the IDs."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def _compute_spaced_seeds(
    hashes: np.ndarray,
    row_indices: np.ndarray,
    masks: tuple[str, ...],
    seed_filter: SeedFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed positions and hashes in position order, excluding seeds that span texts."""
    seeds_by_mask = []
    for mask_index, mask in enumerate(masks):
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_index, np.uint64)
        for offset, bit in enumerate(mask):
            if bit == "1":
                seeds *= HASH_BASE
                seeds += hashes[offset : offset + len(seeds)]
        positions = seed_filter(seeds) if seed_filter else np.arange(len(seeds))
        positions = positions[
            row_indices[positions] == row_indices[positions + len(mask) - 1]
        ]
        seeds_by_mask.append(np.stack([positions, seeds[positions].view(np.int64)]))
    positions, seeds = np.hstack(seeds_by_mask)
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _verify_alignment(
    doc: pa.StructScalar, item: pa.StructScalar, shift: int, config: OverlapConfig
) -> dict:
    """Compare two excerpts term by term, with ``item`` starting ``shift`` terms into ``doc``.

    Returns the document span and item positions of the matching terms in windows within the
    substitution limit, or an empty dict if there are none.
    """
    doc_terms = doc["terms"].values.to_numpy()[max(shift, 0) :]
    item_terms = item["terms"].values.to_numpy()[max(-shift, 0) :]
    is_match = doc_terms[: len(item_terms)] == item_terms[: len(doc_terms)]
    window = np.ones(min(config.window, item["n_terms"].as_py()), int)
    if len(is_match) < len(window):
        return {}
    within_limit = np.convolve(~is_match, window, "valid") <= config.allowed(
        len(window)
    )
    match_positions = np.flatnonzero(
        is_match & (np.convolve(within_limit, window) > 0)
    ) + max(shift, 0)
    if not len(match_positions):
        return {}
    return {
        "start": doc["starts"][match_positions[0]].as_py(),
        "end": doc["ends"][match_positions[-1]].as_py(),
        "places": (match_positions - shift + item["first"].as_py()).tolist(),
    }
