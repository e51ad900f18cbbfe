"""Rule-based quality filtering for documents and the hosts that publish them.

The rules catch most low-quality documents. If most of a host's documents fail, its remaining
documents are rejected too. Failure rates are noisy for small hosts, so every rate is shrunk
towards a beta prior fitted to all hosts (empirical Bayes, using the method of moments).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    sqrt,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from ordermart.functions.text import quoted
from ordermart.llm import splitting
from ordermart.llm.rows import unnest_row, nest_row
from ordermart.llm.tasks import with_derived_columns
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_stuttered_words",
    "n_lines",
)
BASE_RULES = ("too_short", "repetitive")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Minimum and maximum prior strength, as a pseudo-count of documents per host.
PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level and host-level quality thresholds.

    A host is rejected if its smoothed failure rate is more than ``host_margin`` posterior
    standard deviations above both ``max_host_failure_rate`` and the mean rate across hosts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.4
    max_upper_case_share: float = 0.6
    max_stutter_share: float = 0.4
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on :func:`with_quality_signals` output."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": (
                col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines")
            ),
            "upper_case": col("n_upper_words") > self.max_upper_case_share * n_words,
            "stutter": col("n_stuttered_words") > self.max_stutter_share * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }

    def failed_rules(self) -> Column:
        names = (when(failed, name) for name, failed in self.failures().items())
        return array_compact(array(*names))


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add quality signal columns computed over the full ``text``; all are zero for null text.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_upper_words`` uppercase words, ``n_stuttered_words`` words equal to the previous word, and
    ``n_repeat_words`` words covered by an 8-gram that occurs more than once in the text.
    ``n_symbols`` counts ``SYMBOLS``, ``n_lines`` non-blank lines, and ``n_dup_lines`` non-blank
    lines that duplicate an earlier one. Existing columns with these names are replaced.
    """
    return with_derived_columns(
        docs, "text", _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def evaluate_hosts(
    signals: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate document signals by ``host`` into per-rule failure counts and a rejection flag.

    Hosts are weighted equally in the prior so that one large host cannot dominate it.
    Rows with a null host are excluded.
    """
    failures = (
        count_if(failed).alias(f"n_{name}") for name, failed in rules.failures().items()
    )
    hosts = materialize(
        signals.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(size(rules.failed_rules()) > 0).alias("n_failed"),
            *failures,
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(hosts)
    posterior_strength = col("n_documents") + prior_strength
    rate = (col("n_failed") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = lower_bound > max(rules.max_host_failure_rate, prior_mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, quality signals and filter results for each row of ``docs``.

    ``kept`` is true if ``failed_rules`` is empty and the host is not rejected. Null or empty text
    fails ``too_short``. Documents without a host are evaluated on their text alone. Duplicate
    rows each count towards their host, null ids are preserved, and other columns are dropped.
    """
    with_host = docs.select("doc_id", _host_column(host), "text")
    signals = materialize(with_quality_signals(with_host).drop("text"))
    hosts = evaluate_hosts(signals, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    salted = signals.withColumn("lot", xxhash64("doc_id", "word_chars"))
    joined = lookup(salted, hosts, ["host"], spread_by="lot").drop("lot")
    return (
        joined.fillna({"host_rejected": False})
        .withColumn("failed_rules", rules.failed_rules())
        .withColumn("kept", expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def drop_low_quality_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks ``kept``, with all columns unchanged.

    Signals are computed twice: to evaluate hosts, then to filter rows. This avoids materializing
    the corpus, and also avoids shuffling it if the rejected hosts are few enough to broadcast.
    """
    hosts = evaluate_hosts(
        with_quality_signals(docs.select(_host_column(host), "text")), rules
    )
    rejected = materialize(
        hosts.filter("host_rejected").select("host", "host_rejected")
    )
    salted = nest_row(
        docs, _host_column(host), xxhash64("doc_id", octet_length("text")).alias("lot")
    )
    candidates = lookup(salted, rejected, ["host"], spread_by="lot").filter(
        "host_rejected IS NULL"
    )
    signals = with_quality_signals(candidates.select("row", "row.text"))
    return unnest_row(signals.filter(size(rules.failed_rules()) == 0))


def _host_column(host: Column | str) -> Column:
    return (
        (col(quoted(host)) if isinstance(host, str) else host)
        .cast("string")
        .alias("host")
    )


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta).

    The more host failure rates vary beyond sampling noise, the weaker the prior.
    """
    rate = col("n_failed") / col("n_documents")
    moments = hosts.agg(avg(rate), var_samp(rate), avg(1 / col("n_documents")))
    mean, variance, mean_inverse_count = moments.first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_count == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words = splitting.words(texts)
    lines = splitting.lines(texts)
    dict_encoded = words.values.dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    data, bounds = splitting.flatten_bytes(texts)
    line_codes = lines.values.dictionary_encode().indices.to_numpy()
    distinct_line_rows = np.unique(lines.rows << 32 | line_codes) >> 32
    repeats_previous = np.diff(words.rows << 32 | codes, prepend=-1) == 0
    return [
        np.diff(words.bounds),
        words.sum(pc.utf8_length(dict_encoded.dictionary).to_numpy()[codes]),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), bounds)),
        np.diff(lines.bounds) - np.bincount(distinct_line_rows, minlength=len(texts)),
        words.sum(_in_repeated_window(codes, words.rows)),
        words.sum(
            pc.utf8_is_upper(dict_encoded.dictionary).to_numpy(zero_copy_only=False)[
                codes
            ]
        ),
        words.sum(repeats_previous),
        np.diff(lines.bounds),
    ]


def _in_repeated_window(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mark words in repeated n-grams by grouping on ever longer prefixes and pruning singletons."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(rows[:-last_offset] == rows[last_offset:])
    group_ids = rows[starts]
    for offset in range(REPEAT_WINDOW):
        refined = pa.array(group_ids << 32 | codes[starts + offset]).dictionary_encode()
        group_ids = refined.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
