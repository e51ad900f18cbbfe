import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import queries
from ordermart.llm.encoding import resolve_tokenizer_path
from ordermart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    decode_ids,
    plain_ids,
    sample_rows,
    add_conflicting_columns,
)


def expected_pieces(rows):
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            pieces[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def sequence_lengths(placements):
    """Return the piece lengths of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert max(map(sum, sequences.values())) <= 1024
    return list(sequences.values())


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.sampled_from([1, 2, 4, 16]),
    st.sampled_from([0.25, 0.5, 1.0]),
    st.sampled_from(["norm", "dot"]),
)
@settings(max_examples=300, deadline=None)
def test_best_fit_matches_brute_force_search(lengths, max_documents, attention, rule):
    lengths = sorted(lengths, reverse=True)
    limits = (16, max_documents, 256 * attention)
    config = PackingConfig(16, max_documents, attention, (1.0, 0.5, 0.25), rule)

    def compute_utilization(sizes):
        used = sum(sizes), len(sizes), sum(size**2 for size in sizes)
        return np.divide(used, limits)

    sequences, expected = {}, []
    for piece_index, length in enumerate(lengths):
        costs = {}
        for sequence_id, packed_lengths in sequences.items():
            if (
                remaining := 1 - compute_utilization([*packed_lengths, length])
            ).min() >= 0:
                costs[sequence_id] = remaining * (
                    remaining if rule == "norm" else compute_utilization([length])
                )
        sequence_id = min(
            costs,
            key=lambda candidate: costs[candidate] @ config.weights,
            default=piece_index,
        )
        expected.append((sequence_id, sum(sequences.get(sequence_id, []))))
        sequences.setdefault(sequence_id, []).append(length)
    assert list(zip(*pack_best_fit(np.array(lengths, np.int64), config))) == expected


def test_sample_data_packing_is_near_optimal(spark, medium_data):
    placements = queries.packing_plan(spark, medium_data).collect()
    assert Counter(row[:5] for row in placements) == expected_pieces(
        sample_rows(medium_data)
    )
    assert len(sequence_lengths(placements)) <= 1.01 * math.ceil(
        sum(r.length for r in placements) / 1024
    )


def test_batched_packing_has_low_overhead_and_is_partition_independent(
    spark, as_if_large
):
    lengths = (
        np.random.default_rng(0).lognormal(5.5, 0.8, 3000).clip(1, 1024).astype(int)
    )
    pieces = add_conflicting_columns(make_pieces_df(spark, lengths))
    placements = pack_pieces(pieces, hand_size=500).collect()
    unbatched_sequence_count = len(
        set(pack_best_fit(np.sort(lengths)[::-1], PackingConfig())[0])
    )
    assert len(sequence_lengths(placements)) <= unbatched_sequence_count + 6
    assert row_multiset(pack_pieces(pieces.repartition(7), hand_size=500)) == Counter(
        map(tuple, placements)
    )


def test_assembled_sequences_contain_piece_token_ids(spark):
    texts = ["one two three four five", "six", None]
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        2,
        4,
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, PackingConfig(tokens=4))
    ).orderBy("sequence_id")
    first_ids, second_ids = (plain_ids(text) + [2] for text in texts[:2])
    assert [
        (decode_ids(row.ids), row.doc_ids, row.lengths) for row in sequences.collect()
    ] == [
        (first_ids[2:], [0], [4]),
        (first_ids[:2] + second_ids, [0, 1], [2, 2]),
        ([2], [2], [1]),
    ]


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(make_pieces_df(spark, [1025]))


def test_edge_case_rows(odd_docs, no_docs):
    placements = queries.plan_sequences(odd_docs).collect()
    assert Counter(row[:5] for row in placements) == expected_pieces(EDGE_CASE_ROWS)
    assert sequence_lengths(placements)
    assert queries.plan_sequences(no_docs).count() == 0
