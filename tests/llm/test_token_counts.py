from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from ordermart.llm import queries
from ordermart.llm.encoding import resolve_tokenizer_path
from ordermart.llm.token_counts import (
    SPACE_MARK,
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, sample_rows

MODEL = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def build_reference_model(vocabulary):
    """Build a ``tokenizers`` unigram model with the same pieces as ``vocabulary``."""
    fallback_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *fallback_pieces, *vocabulary.scores.items()]
    return Unigram(pieces, 0, vocabulary.byte_fallback)


@cache
def real_vocabulary():
    return UnigramVocabulary.from_sentencepiece(MODEL)


def expected_counts(rows):
    model = build_reference_model(real_vocabulary())
    normalizer = SentencePieceProcessor(model_file=MODEL)
    normalized = ((row[0], normalizer.normalize(row[1] or "")) for row in rows)
    return Counter((doc_id, len(model.tokenize(text))) for doc_id, text in normalized)


def counts(vocabulary, *texts):
    return TokenCounter(vocabulary).count(pa.array(texts)).tolist()


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert counts(UnigramVocabulary(scores), "abcd") == [3]
    assert counts(UnigramVocabulary(scores | {"abc": -2.5}), "abcd") == [2]


def test_unknown_characters_are_fused_or_use_byte_fallback():
    assert counts(UnigramVocabulary({"a": -1.0}), "aé漢a?") == [4]
    assert counts(UnigramVocabulary({"a": -1.0}, byte_fallback=True), "aé漢a?") == [8]


@given(
    st.dictionaries(
        st.text("ab.é" + SPACE_MARK, min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -14.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aab.é ?", max_size=20), min_size=1, max_size=4),
)
@settings(max_examples=300, deadline=None)
def test_matches_tokenizers_library_with_frequent_ties(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    model = build_reference_model(vocabulary)
    expected = [len(model.tokenize(text.replace(" ", SPACE_MARK))) for text in texts]
    assert counts(vocabulary, *texts) == expected


def test_matches_sentencepiece_on_unigram_model(small_data, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(real_vocabulary().normalizer)
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = real_vocabulary().scores.get(piece.piece, 0)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    texts = [row[1] or "" for row in [*sample_rows(small_data), *EDGE_CASE_ROWS[:-1]]]
    expected = list(
        map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    )
    assert counts(UnigramVocabulary.from_sentencepiece(path), *texts) == expected


def test_sample_data_matches_reference(spark, small_data):
    actual = row_multiset(queries.document_token_counts(spark, small_data))
    assert actual == expected_counts(sample_rows(small_data))


def test_edge_case_rows(odd_docs, no_docs):
    actual = row_multiset(
        count_tokens(odd_docs, real_vocabulary()), "doc_id", "n_tokens"
    )
    assert actual == expected_counts(EDGE_CASE_ROWS)
    assert count_tokens(no_docs, real_vocabulary()).count() == 0
