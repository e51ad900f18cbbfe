"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first. Each goes to the best-fitting open sequence
with room in all three dimensions, scored by the weighted norm of the residual capacity or by the
weighted dot product of that residual with the piece's demand (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for vector bin packing", 2011).

To run in parallel, pieces are ranked by length and assigned round-robin to groups of bounded size
(the ``hand`` column). Each group then mirrors the corpus's length distribution, and packing groups
independently costs about one extra sequence per group. Packing uses only the lengths; token ids
are joined back at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ordermart.llm.encoding import Encoder
from ordermart.llm.rows import unnest_row, nest_row
from ordermart.llm.splitting import to_binary_array, bounds_to_row_indices, prefix_sums
from ordermart.llm.tasks import CHUNK_BYTES, with_derived_columns, ship_library
from ordermart.operators.joins import shuffle_partitions
from ordermart.operators.windows import add_global_row_number
from ordermart.sources.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the best-fit scoring rule.

    ``attention`` is a fraction of the cost of one full-length piece. A piece that exceeds it
    gets its own sequence. ``weights`` apply to tokens, documents and attention, each normalized
    by its capacity.
    """

    tokens: int = 1024
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Capacities must be positive")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"Unknown rule {self.rule!r}")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only documents over ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be
    shorter than ``max_tokens``. Null or empty text yields one piece containing ``end_id``. Rows
    with a null or duplicate ``doc_id`` are encoded as usual, and other columns are dropped.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = encoder_bc.value.encode(texts, end_id)
        token_counts = np.diff(bounds)
        piece_bounds = prefix_sums(-(-token_counts // max_tokens))
        rows = bounds_to_row_indices(piece_bounds)
        piece = np.arange(len(rows)) - piece_bounds[rows]
        start = np.maximum(piece * max_tokens - (-token_counts % max_tokens)[rows], 0)
        offsets = np.append(bounds[rows] + start, len(ids))
        columns = [
            piece.astype(np.int32),
            start,
            np.diff(offsets),
            to_binary_array(ids, offsets),
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "ids"]
        )
        return [pa.ListArray.from_arrays(piece_bounds.astype(np.int32), pieces)]

    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    encoded = with_derived_columns(
        docs.select("doc_id", "text"), "text", tokenize, schema, 2 * CHUNK_BYTES
    )
    return encoded.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), hand_size: int = 16_384
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` in it to each :func:`tokenize_into_pieces` row.

    Every row is placed exactly once, and pieces are contiguous from offset 0. Ties in length are
    broken by ``doc_id`` and ``piece``, so the result does not depend on input partitioning.
    Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. No task holds more than ``hand_size`` pieces at a time.
    """
    ship_library(pieces.sparkSession)
    keyed = materialize(nest_row(pieces, monotonically_increasing_id().alias("key")))
    sizes = keyed.select("key", "row.length", "row.doc_id", "row.piece")
    n_pieces, max_length = sizes.agg(count("*"), F.max("length")).first()
    if n_pieces and max_length > config.tokens:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {config.tokens}"
        )
    n_groups = max(math.ceil(n_pieces / hand_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        first_pieces, offsets = pack_best_fit(group["length"].to_numpy(), config)
        columns = [group["key"], group["rank"].take(first_pieces), offsets]
        return pa.table(columns, ["key", "sequence_id", "offset"])

    ranked = add_global_row_number(
        sizes, [desc("length"), "doc_id", "piece", "key"], "rank"
    )
    with_group = ranked.selectExpr(
        "key", "length", "rank", f"int(rank % {n_groups}) AS hand"
    )
    n_partitions = min(n_groups, shuffle_partitions(pieces.sparkSession))
    grouped = with_group.repartitionById(n_partitions, "hand").groupBy("hand")
    assignments = grouped.applyInArrow(
        pack_group, "key long, sequence_id long, offset long"
    )
    return unnest_row(
        keyed.join(materialize(assignments), "key"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces using best-fit decreasing; ``lengths`` must be sorted in descending order.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset.
    """
    max_attention = config.attention * config.tokens**2
    limits = np.array([config.tokens, config.documents, max_attention], float)
    weights = np.array(config.weights) / limits**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    # Row i is the remaining capacity of the sequence that starts with piece i, if there is one.
    remaining = np.asfortranarray(limits - demands)
    first_pieces = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    n_full = np.count_nonzero(lengths == config.tokens)
    # Skip pieces longer than half the token limit: no two of them can share a sequence.
    for piece in np.flatnonzero(2 * lengths <= config.tokens):
        demand = demands[piece]
        candidates = n_full + np.flatnonzero(remaining[n_full:piece, 0] >= demand[0])
        residual = remaining[candidates] - demand
        feasible = np.flatnonzero((residual >= 0).all(axis=1))
        if len(feasible):
            residual = residual[feasible]
            costs = (
                residual * (residual if config.rule == "norm" else demand)
            ) @ weights
            best = candidates[feasible[costs.argmin()]]
            first_pieces[piece], offsets[piece] = (
                best,
                config.tokens - remaining[best, 0],
            )
            remaining[best] -= demand
            remaining[piece] = -1
    return first_pieces, offsets
