"""Toxicity scoring with a factorization machine over hashed terms.

Features are the hashed terms and stems of the full text, weighted by length-normalized frequency.
In addition to linear weights, the model learns pairwise interactions that a linear model cannot
express, such as an insult co-occurring with the name of a group.

Spark draws a bounded sample of the labelled documents, and every hash bucket found in more than one
of them becomes a feature. The model is fitted on the sample's sparse feature vectors and broadcast,
so scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, xxhash64

from ordermart.llm.factorization import (
    FactorizationMachine,
    SparseMatrix,
    TrainingConfig,
    fit_factorization_machine,
)
from ordermart.llm.splitting import Terms, to_binary_array
from ordermart.llm.tasks import with_derived_columns
from ordermart.operators.dedup import first_per_key
from ordermart.sources.scratch import materialize

HASH_BITS = 24
STEM_LENGTHS = (4, 5, 6, 7)

# Term counts are normalized towards a length of TYPICAL_TERMS; PADDING_TERMS smooths short texts.
# Scaling by the square root of the length ratio keeps long texts from diluting their toxic terms.
TYPICAL_TERMS = 300
PADDING_TERMS = 100

_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f2")])


@dataclass(frozen=True)
class HashedFeatures:
    """Text vectorizer with one feature column for each of the hash ``buckets``."""

    buckets: np.ndarray

    def values(self, texts: pa.Array) -> SparseMatrix:
        """Return a feature matrix with one row per text and entries sorted by row and column."""
        rows, buckets, lengths = _hash_terms(texts)
        columns = self._column_of.take(buckets)
        matched = np.flatnonzero(columns)
        entry_keys, counts = np.unique(
            rows[matched] << HASH_BITS | (columns[matched] - 1), return_counts=True
        )
        rows, columns = np.divmod(entry_keys, 1 << HASH_BITS)
        values = np.log1p(
            counts * np.sqrt(TYPICAL_TERMS / (lengths + PADDING_TERMS))[rows]
        )
        return SparseMatrix(rows, columns, values, (len(texts), len(self.buckets)))

    @cached_property
    def _column_of(self) -> np.ndarray:
        """Lookup table from bucket to 1-based column index, with 0 for unused buckets."""
        table = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.buckets)))
        table[self.buckets] = 1 + np.arange(len(self.buckets))
        return table


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    machine: FactorizationMachine


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``docs.text``, joined on ``doc_id``.

    Samples at most ``max_examples`` labelled documents by id hash, and collects six bytes per
    nonzero feature value to the driver. Labels with a null or with no matching document are
    ignored, and an id with conflicting labels is treated as toxic. Documents are deduplicated by
    id. Unless both classes are present, the model gives every text the same score.
    """
    valid_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = materialize(first_per_key(labelled, ["doc_id"], [xxhash64("text")]))
    bucket_counts = _count_recurring_buckets(examples).toArrow().sort_by("bucket")
    buckets, toxic_doc_freq, doc_freq = (
        column.to_numpy() for column in bucket_counts.columns
    )
    features = HashedFeatures(buckets)

    def encode_features(texts: pa.Array) -> list[pa.Array]:
        x = features.values(texts)
        entries = np.empty(len(x.values), _SPARSE_ENTRY_DTYPE)
        entries["column"], entries["value"] = x.columns, x.values
        offsets = np.searchsorted(x.rows, np.arange(len(texts) + 1))
        return [
            to_binary_array(
                entries.view(np.uint8), offsets * _SPARSE_ENTRY_DTYPE.itemsize
            )
        ]

    table = (
        with_derived_columns(examples, "text", encode_features, "x binary")
        .drop("text")
        .toArrow()
    )
    id_order = pc.sort_indices(table["doc_id"]).to_numpy()
    packed = table["x"]

    def load_batch(indices: np.ndarray) -> SparseMatrix:
        buffers = [packed[row].as_py() for row in id_order[indices].tolist()]
        rows = np.repeat(
            np.arange(len(buffers)),
            [len(buf) // _SPARSE_ENTRY_DTYPE.itemsize for buf in buffers],
        )
        entries = np.frombuffer(b"".join(buffers), _SPARSE_ENTRY_DTYPE)
        shape = (len(buffers), len(buckets))
        return SparseMatrix(
            rows, entries["column"].astype("i8"), entries["value"].astype("f4"), shape
        )

    is_toxic = table["toxic"].to_numpy().astype(bool)[id_order]
    feature_scores = 1 + _g_statistic(
        toxic_doc_freq, doc_freq, is_toxic.sum(), len(is_toxic)
    )
    penalties = (feature_scores.max(initial=1) / feature_scores).astype(np.float32)
    machine = fit_factorization_machine(load_batch, is_toxic, penalties, training)
    return ToxicityModel(features.buckets, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, where higher means the full ``text`` is more likely toxic.

    The score depends only on the text, so identical texts tie. Null is treated as empty text and
    gets the model's base rate. All rows are kept, and an existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (HashedFeatures(model.buckets), model.machine)
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, machine = broadcast_model.value
        # Round away floating-point noise from the summation order, which varies with batch size.
        return [machine.probabilities(features.values(texts)).round(10)]

    return with_derived_columns(docs, "text", score_batch, "score double")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every term and stem, and the term count per row."""
    terms = Terms(texts.to_pylist())
    rows = [terms.rows]
    hashes = [terms.hashes()]
    term_lengths = terms.ends - terms.starts
    for stem_length in STEM_LENGTHS:
        long_enough = np.flatnonzero(term_lengths >= stem_length)
        rows.append(terms.rows[long_enough])
        hashes.append(~terms.hashes(stem_length)[long_enough])
    buckets = (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    return np.concatenate(rows), buckets, np.diff(terms.bounds)


def _count_recurring_buckets(examples: DataFrame) -> DataFrame:
    """Count toxic (``toxic``) and total (``texts``) examples per ``bucket`` found in two or more."""

    def extract_buckets(texts: pa.Array) -> list[pa.Array]:
        rows, buckets, _ = _hash_terms(texts)
        keys = np.sort(rows << HASH_BITS | buckets)
        rows, buckets = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << HASH_BITS)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int32))
        ]

    return (
        with_derived_columns(examples, "text", extract_buckets, "buckets array<int>")
        .select("toxic", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )


def _g_statistic(
    toxic_doc_freq: np.ndarray, doc_freq: np.ndarray, num_toxic: int, num_docs: int
) -> np.ndarray:
    """Compute the G-test statistic of each feature against the label."""

    def sum_xlogx(*counts):
        return sum(count * np.log(count + 1e-12) for count in counts)

    clean_doc_freq = doc_freq - toxic_doc_freq
    observed = (
        toxic_doc_freq,
        clean_doc_freq,
        num_toxic - toxic_doc_freq,
        num_docs - num_toxic - clean_doc_freq,
    )
    marginals = doc_freq, num_docs - doc_freq, num_toxic, num_docs - num_toxic
    return 2 * (sum_xlogx(*observed, num_docs) - sum_xlogx(*marginals))
