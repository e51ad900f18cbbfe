"""The "insults" and "groups" in this module are synthetic test data."""

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ordermart.llm import queries
from ordermart.llm.factorization import FactorizationMachine, TrainingConfig
from ordermart.llm.toxicity import (
    STEM_LENGTHS,
    HashedFeatures,
    score_toxicity,
    train_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_text,
    sample_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 5, (5, 3)))
    )
    x = rng.random(5)
    interactions = np.triu(np.outer(x, x) * (model.factors @ model.factors.T), 1).sum()
    logit = model.bias + x @ model.weights + interactions
    assert model.probabilities(x[None]) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # No word is predictive alone: "grubby" is toxic only with "gnomes", "lanky" only with "elves".
    rng = Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{('grubby', 'lanky')[insult]} {make_text(25, n)} {('gnomes', 'elves')[group]}"
        for n, (insult, group) in enumerate(pairs)
    ]
    is_toxic = [int(insult == group) for insult, group in pairs]
    docs = documents(spark, enumerate(texts))
    labels = make_labels_df(spark, [*enumerate(is_toxic[:700])])

    def held_out_accuracy(rank):
        model = train_model(docs, labels, training=TrainingConfig(rank=rank))
        scores = row_multiset(
            score_toxicity(docs.filter("doc_id >= 700"), model), "doc_id", "score"
        )
        return np.mean([(score > 0.5) == is_toxic[doc_id] for doc_id, score in scores])

    assert held_out_accuracy(rank=4) > 0.95
    assert held_out_accuracy(rank=0) < 0.7


def test_every_word_of_a_large_lexicon_is_a_feature(spark):
    rng = Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(2400)]
    # Odd-indexed texts sample the odd-indexed words, which act as the insults.
    texts = [
        " ".join([make_text(10, n), *rng.sample(words[n % 2 :: 2], 8)])
        for n in range(6000)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(len(texts))])
    model = train_model(documents(spark, enumerate(texts)), labels)
    assert len(model.machine.weights) == len(model.machine.factors) > len(words)
    features = HashedFeatures(model.buckets).values(pa.array(words))
    assert np.bincount(features.rows).tolist() == [1 + len(STEM_LENGTHS)] * len(words)

    word_scores_df = score_toxicity(documents(spark, enumerate([*words, ""])), model)
    *scores, baseline = (
        score for _, score in sorted(row_multiset(word_scores_df, "doc_id", "score"))
    )
    n_correct = sum(
        s > baseline if n % 2 else s < baseline for n, s in enumerate(scores)
    )
    assert n_correct > len(words) / 2


def test_detects_single_insult_in_long_text(spark):
    # Every toxic training example is short and contains three insults.
    rng = Random(0)
    insults = ["grubby", "nitwit", "dolt", "buffoon"]
    is_toxic = [int(n % 4 == 0) for n in range(600)]
    texts = [
        " ".join([make_text(200, n), *rng.sample(insults, 3 * label)])
        for n, label in enumerate(is_toxic)
    ]
    model = train_model(
        documents(spark, enumerate(texts)),
        make_labels_df(spark, [*enumerate(is_toxic)]),
    )
    clean_text = make_text(1000, 999)
    unseen_docs = documents(spark, enumerate([clean_text, f"{clean_text} buffoon"]))
    scores = dict(
        score_toxicity(unseen_docs, model).select("doc_id", "score").collect()
    )
    assert scores[0] < 0.3 and scores[1] > 0.7


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    predictions = row_multiset(queries.toxicity_scores(spark, medium_data))
    is_toxic = {
        doc_id: label for doc_id, _, label in sample_rows(medium_data, "labels")
    }
    outcomes = []
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in is_toxic:
            outcomes.append((is_toxic[doc_id], predicted))
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.7 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )

    docs, labels = (
        queries.read_table(spark, medium_data, n) for n in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert row_multiset(queries.toxicity_scores(spark, str(tmp_path))) == predictions


@pytest.mark.parametrize(
    "labelled",
    [[], [(1, 1)], [(1, 1), (1, 0), (2, 0), (-7, 0), (None, 1), (5, None), (99, 1)]],
)
def test_edge_case_rows(spark, odd_docs, labelled):
    model = train_model(odd_docs, make_labels_df(spark, labelled))
    scores = row_multiset(
        score_toxicity(odd_docs, model).fillna({"text": ""}), "text", "score"
    )
    assert scores.total() == len(EDGE_CASE_ROWS)
    assert len(scores) == len({text or "" for _, text in EDGE_CASE_ROWS})
    assert all(0 <= score <= 1 for _, score in scores)


def test_empty_table(spark, no_docs):
    assert (
        score_toxicity(
            no_docs, train_model(no_docs, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )
