import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermart.llm import queries
from ordermart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from ordermart.llm.splitting import Terms
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_text,
    sample_rows,
    add_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def brute_force_alignment(text, item):
    """Compare all window pairs and return (matched item term count, start, end), or None."""
    doc_terms = list(re.finditer(r"\w+", text))
    item_terms = item.split()
    window_size = min(13, len(item_terms))
    pairs = set()
    for doc_start in range(len(doc_terms) - window_size + 1 if window_size >= 8 else 0):
        for item_start in range(len(item_terms) - window_size + 1):
            aligned = ((doc_start + k, item_start + k) for k in range(window_size))
            matches = [(a, b) for a, b in aligned if doc_terms[a][0] == item_terms[b]]
            if window_size - len(matches) <= 2 * window_size // 13:
                pairs.update(matches)
    if pairs:
        return (
            len({b for _, b in pairs}),
            doc_terms[min(pairs)[0]].start(),
            doc_terms[max(pairs)[0]].end(),
        )
    return None


def test_terms_ignore_case_and_punctuation():
    texts = ["Größe, größe—GRÖßE's", "", "x漢字 12"]
    terms = Terms(texts)
    actual = [
        texts[row][start:end]
        for row, start, end in zip(terms.rows, terms.starts, terms.ends)
    ]
    assert actual == ["Größe", "größe", "GRÖßE", "s", "x", "漢", "字", "12"]
    assert len(set(terms.hashes())) == 6
    assert terms.hashes(prefix=2)[0] == Terms(["gr"]).hashes()[0]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(max_bitmap_bytes=8)]
)
def test_overlaps_match_brute_force_alignment(spark, as_if_large, overlap):
    rng = Random(0)
    items = [make_text(length, length, 999) for length in (7, 8, 12, 13, 30, 140)] + [
        "la li " * 9
    ]
    texts = []
    for n in range(70):
        words = items[n % len(items)].split()[rng.choice([0, 0, 5]) :]
        mutation_rate = rng.choice([0, 0.1, 0.2, 0.3])
        mutated_words = [
            "other" if rng.random() < mutation_rate else word for word in words
        ]
        texts.append(
            " ".join(
                [
                    make_text(n % 3 * 30, 1000 + n),
                    *mutated_words,
                    make_text(n % 4, 2000 + n),
                ]
            )
        )
    expected = Counter(
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len({*text.split()} & {*item.split()}) > 1
        and (match := brute_force_alignment(text, item))
    )
    docs = documents(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, enumerate(items))
    actual = find_overlaps(docs, benchmark, overlap)
    assert (
        row_multiset(actual, "doc_id", "item_id", "matched_terms", "start", "end")
        == expected
    )
    assert 20 < len(expected) < 60


def test_detects_overlap_despite_uppercase_symbols_and_every_fifth_word_replaced(spark):
    item = make_text(40, 0)
    obfuscated = " | ".join(
        "x" if i % 5 == 4 else w.upper() for i, w in enumerate(item.split())
    )
    docs = documents(
        spark, enumerate([obfuscated, " ".join(item.split()[:9]), make_text(40, 1)])
    )
    flagged = flag_contamination(docs, make_benchmark_df(spark, [(5, item)]))
    assert set(
        row_multiset(
            flagged, "doc_id", "contaminated", "n_items", "item_id", "matched_terms"
        )
    ) == {
        (0, True, 1, 5, 32),
        (1, False, 0, None, 0),
        (2, False, 0, None, 0),
    }


def test_flags_sample_documents_containing_a_benchmark_item(spark, medium_data):
    items = [text for _, text in sample_rows(medium_data, "benchmark")]
    expected = {
        (row[0], any(item in row[1] for item in items))
        for row in sample_rows(medium_data)
    }
    actual = row_multiset(
        queries.benchmark_contamination(spark, medium_data), "doc_id", "contaminated"
    )
    assert set(actual) == expected and any(contaminated for _, contaminated in expected)


def test_contaminated_duplicates_are_distributed_across_partitions(spark, as_if_large):
    item = make_text(20, 0)
    near_miss = " ".join(item.split()[:9])
    docs = documents(
        spark, [(None, item)] * 400 + [(1, near_miss), (2, make_text(20, 1))]
    )
    benchmark = make_benchmark_df(spark, [(5, item)])
    rows_per_partition = row_multiset(
        find_overlaps(docs, benchmark).select(spark_partition_id())
    )
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 300
    assert row_multiset(drop_contaminated(docs, benchmark), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, make_text(20, 1)),
        (1, make_text(20, 1)),
        (None, LONG_TEXT[-150:]),
        (2, None),
        (3, ""),
    ]
    benchmark = make_benchmark_df(spark, items)
    expected = Counter(
        (doc_id, int(text in (make_text(60, 1), LONG_TEXT)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        row_multiset(flag_contamination(odd_docs, benchmark), "doc_id", "n_items")
        == expected
    )
    assert row_multiset(
        flag_contamination(odd_docs, benchmark.limit(0)), "n_items"
    ) == {(0,): len(EDGE_CASE_ROWS)}
    assert flag_contamination(no_docs, benchmark).count() == 0
