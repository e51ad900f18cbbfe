"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi forward pass then
tracks only the best score and its token count at each position, with no lattice, backtracking
or id list. The behavior matches SentencePiece and ``tokenizers``:

- ties between paths to a position go to the path whose last piece starts earliest;
- an out-of-vocabulary character scores 10 below the lowest-scoring piece and loses all ties;
- with byte fallback, such a character counts as one token per UTF-8 byte; otherwise,
  consecutive out-of-vocabulary characters count as a single token.

Texts are first split at boundaries no piece can span, and each distinct segment is counted once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordermart.llm.splitting import SegmentCache, split_segments
from ordermart.llm.tasks import CHUNK_BYTES, with_derived_columns

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

# Derived scores are rounded to multiples of this step so that their sums are exact and ties are
# identical in single and double precision.
_SCORE_STEP = 1 / 16


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities. ``SPACE_MARK`` represents a space.

    ``normalizer`` is a serialized SentencePiece model used to normalize texts before counting.
    """

    scores: Mapping[str, float] = field(repr=False)
    byte_fallback: bool = False
    normalizer: bytes | None = field(default=None, repr=False)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram scores are used as is, so counts match that tokenizer exactly. BPE models only
        have merge ranks, which are converted to log-probabilities using Zipf's law. Counts then
        match a unigram tokenizer with the same pieces and only approximate the BPE counts.
        """
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        if all(score.is_integer() for score in scores.values()):
            scores = _compute_zipf_scores(sorted(scores, key=scores.get, reverse=True))
        return cls(scores, any(map(model.is_byte, ids)), serialized)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding special tokens.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates, and no
    shuffle is needed. An existing ``n_tokens`` column is replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary)
    )

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        return [broadcast_counter.value.count(texts)]

    return with_derived_columns(
        docs, "text", compute_counts, "n_tokens long", 2 * CHUNK_BYTES
    )


class TokenCounter:
    """Token counter that builds its automaton lazily, so only the vocabulary is broadcast."""

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores:
            raise ValueError("The vocabulary has no pieces")
        self._scores = {
            p.replace(SPACE_MARK, " "): s for p, s in vocabulary.scores.items()
        }
        self._characters = frozenset(piece for piece in self._scores if len(piece) == 1)
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer_model = vocabulary.normalizer

    def count(self, texts: pa.Array) -> np.ndarray:
        normalize = self._normalizer.normalize if self._normalizer_model else str
        normalized = [
            normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        segments = split_segments(
            pa.array(normalized, pa.large_string()), self._safe_cuts
        )
        encoded = segments.values.dictionary_encode()
        return segments.sum(
            np.array(self._memo(encoded.dictionary), np.int64)[
                encoded.indices.to_numpy()
            ]
        )

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, then by descending length.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=itemgetter(0)
            )
        # Track the best path ending at each character; index -1 holds the initial empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[len(text) - 1]

    def _unknown_matches(self, text: str) -> list[tuple]:
        return [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(escaped.encode()) if self._byte_fallback else None,
                ),
            )
            for i, (char, escaped) in enumerate(
                zip(text, text.replace(" ", SPACE_MARK))
            )
            if char not in self._characters
        ]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._apart.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary

    @cached_property
    def _apart(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split.

        The second byte must be an in-vocabulary ASCII non-letter, and no piece may contain the pair.
        """
        can_split = np.zeros((256, 256), bool)
        can_split[
            :, [ord(c) for c in self._characters if c.isascii() and not c.isalpha()]
        ] = True
        for piece in self._scores:
            data = np.frombuffer(piece.encode(), np.uint8)
            can_split[data[:-1], data[1:]] = False
        return can_split

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._normalizer_model)

    @cached_property
    def _memo(self) -> SegmentCache[int]:
        return SegmentCache(
            lambda segments: [self._viterbi(segment.decode()) for segment in segments],
            10**6,
        )


def _compute_zipf_scores(ranked_pieces: list[str]) -> dict[str, float]:
    weights = 1 / np.arange(1, len(ranked_pieces) + 1)
    scores = np.round(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP
    return dict(zip(ranked_pieces, scores.tolist()))
