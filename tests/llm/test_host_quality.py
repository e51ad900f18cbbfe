"""Tests for document and host quality filtering. The low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from ordermart.llm import queries
from ordermart.llm.host_quality import (
    extract_host,
    evaluate_documents,
    drop_low_quality_documents,
    with_quality_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_text,
    sample_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_signals(doc_id, text, *_):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def make_host_rows(**counts_by_host):
    """Build rows from ``host=(failures, total)`` counts, where failing texts are too short."""
    doc_specs = [
        (host, n < failures)
        for host, (failures, total) in counts_by_host.items()
        for n in range(total)
    ]
    return [
        (n, "short" if is_short else make_text(25, n), host)
        for n, (host, is_short) in enumerate(doc_specs)
    ]


def test_signals_match_reference_implementation(spark):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "é#",
        "\n",
        "\r\n",
        " ",
        " ",
        "\x1c",
        "a b a a b a b a ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(1500)
    ]
    assert row_multiset(
        with_quality_signals(documents(spark, rows)), *BASE_COLUMNS
    ) == Counter(reference_signals(*r) for r in rows)


def test_sample_quality_matches_reference_signals_and_labels(spark, medium_data):
    results_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, medium_data).collect()
    }
    for sample in sample_rows(medium_data):
        row = results_by_id[sample[0]]
        assert row[:6] == reference_signals(*sample)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (results_by_id[doc_id], label)
        for doc_id, label, _ in sample_rows(medium_data, "labels")
    ]
    agreement = [
        row.kept == bool(label) for row, label in labeled_rows if not row.base_failed
    ]
    assert sum(agreement) >= 0.99 * len(agreement)


def test_reports_failed_rules_by_name(spark):
    valid_text = make_text(40, 0)
    texts_by_rule = {
        "too_short": "just this",
        "repetitive": " ".join(valid_text.split() * 2),
        "symbols": valid_text.replace(" ", "## "),
        "duplicate_lines": valid_text + "\nmenu" * 6,
        "upper_case": valid_text.upper(),
        "stutter": " ".join(
            f"{word} " * 5 for word in dict.fromkeys(valid_text.split())
        ),
        "word_length": " ".join(word * 9 for word in valid_text.split()),
    }
    results = evaluate_documents(
        documents(spark, enumerate([valid_text, *texts_by_rule.values()]))
    ).orderBy("doc_id")
    assert [row.failed_rules for row in results.collect()] == [
        [],
        *([rule] for rule in texts_by_rule),
    ]


def test_counts_consecutive_repeated_words_per_document(spark):
    texts = ["so so so very so", "so", None, "so\nso So", ""]
    signals = with_quality_signals(
        documents(spark, enumerate(texts)).coalesce(1)
    ).orderBy("doc_id")
    assert [row.n_stuttered_words for row in signals.collect()] == [2, 0, 0, 1, 0]


def test_host_rejection_accounts_for_sample_size(spark, as_if_large):
    baseline_hosts = {f"site{n}": (n % 4, 20) for n in range(30)}
    rows = make_host_rows(
        farm=(80, 100), unlucky=(4, 5), giant=(40, 400), **baseline_hosts
    )
    docs = documents(spark, rows)
    results = evaluate_documents(docs).collect()
    assert {row.host for row in results if row.host_rejected} == {"farm"}
    rates = {row.host: row.host_failure_rate for row in results}
    assert 0 < rates["site0"] < rates["giant"] < rates["unlucky"] < rates["farm"] < 0.8
    assert rates["giant"] == pytest.approx(0.1, abs=0.001)

    expected = {
        doc_id for doc_id, text, host in rows if text != "short" and host != "farm"
    }
    assert {row.doc_id for row in results if row.kept} == expected
    assert row_multiset(drop_low_quality_documents(docs)) == row_multiset(
        docs.filter(docs.doc_id.isin(expected))
    )


def test_no_host_is_rejected_when_failure_rates_are_similar(spark):
    results = evaluate_documents(
        documents(spark, make_host_rows(a=(70, 100), b=(72, 100), c=(68, 100)))
    )
    assert results.filter("kept").count() == 90


def test_extracts_host_from_url(spark):
    rows = [("https://WWW.Example.org:8/a",), ("no url",), (None,)]
    urls = spark.createDataFrame(rows, "u string")
    assert [row[0] for row in urls.select(extract_host("u")).collect()] == [
        "example.org",
        None,
        None,
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [reference_signals(*row) for row in EDGE_CASE_ROWS]
    actual = row_multiset(evaluate_documents(odd_docs), *BASE_COLUMNS, "kept")
    assert actual == Counter((*signals, signals[1] >= 20) for signals in expected)
    assert evaluate_documents(no_docs).count() == 0
