"""Joins that handle key skew and avoid shuffling large tables where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ordermart.functions.text import quoted
from ordermart.sources.scratch import checkpoint

# Approximate sample size for hot key detection. Sampling only affects load balancing;
# every row is still joined.
SAMPLE_BYTES = 256 * 1024**2
MIN_SAMPLE_FRACTION = 1e-3

# Bloom filter size in 64-bit words. It stays selective for up to roughly ten million keys.
BITMAP_WORDS = 2**20

_BYTES_PER_BITMAP_WORD = 24


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a single lookup ``table``; see :func:`lookup_all`."""
    return lookup_all(df, [(table, keys)], spread_by)


def lookup_all(
    df: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to lookup tables with one or a few rows per key, using null-safe equality.

    Spark broadcasts tables within the session's threshold. Larger tables are shuffled, with hot
    keys salted across several tasks and their lookup rows replicated to each. The salt is a hash
    of ``spread_by``, a column that varies within a key, so partitioning is deterministic across
    task retries.

    Spark overestimates the size of aggregates, so ``materialize`` any that are likely to be small.
    """
    threshold = broadcast_limit(df.sparkSession)
    key_hashes = {
        index: _key_hash(df, keys, index)
        for index, (table, keys) in enumerate(tables)
        if estimated_bytes(table) > threshold
    }
    hot_keys = _find_hot_keys(df, list(key_hashes.values())) if key_hashes else None
    for index, (table, keys) in enumerate(tables):
        if index in key_hashes:
            salted = _with_salt_counts(df, key_hashes[index], hot_keys).withColumn(
                "_salt", pmod(xxhash64(spread_by), "_splits")
            )
            replicated = _with_salt_counts(
                table, key_hashes[index], hot_keys
            ).withColumn("_salt", expr("explode(sequence(0, _splits - 1))"))
            df = join_null_safe(salted, replicated, [*keys, "_salt"]).drop(
                "_salt", "_splits"
            )
        else:
            df = join_null_safe(df, table, keys)
    return df


def semi_join(
    table: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Return the rows of a large ``table`` whose key is in ``keys_df``, using null-safe equality.

    Pass ``spread_by``, as for :func:`lookup_all`, if ``table`` may have skewed keys.
    """
    keys_df = keys_df.select(*keys).distinct()
    candidates = _prefilter_by_keys(table, keys_df, keys)
    if spread_by is None:
        return join_null_safe(candidates, keys_df, keys, "left_semi")
    flagged = lookup(
        candidates, keys_df.withColumn("_wanted", lit(True)), keys, spread_by
    )
    return flagged.filter("_wanted").drop("_wanted")


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``keys_df`` and rows that definitely do not.

    A Bloom filter of bounded size is broadcast, so ``table`` is not shuffled. The false positive
    rate grows with the number of keys in ``keys_df``.
    """
    probed = _probe_bloom_filter(table, keys_df, keys, BITMAP_WORDS)
    may_match = col("_possible")
    return tuple(
        probed.filter(condition).drop("_possible")
        for condition in (may_match, ~may_match)
    )


def _prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop some of the rows of ``table`` that cannot match ``keys_df``, to reduce the shuffle.

    A small ``keys_df`` is simply broadcast in the join. Otherwise a Bloom filter is broadcast
    first, as large as the session's broadcast threshold allows. By default this is effective
    for up to a few million keys; beyond that, most rows pass the filter.
    """
    threshold = broadcast_limit(table.sparkSession)
    num_words = threshold // _BYTES_PER_BITMAP_WORD
    if num_words <= 0 or estimated_bytes(keys_df) <= threshold:
        return table
    return (
        _probe_bloom_filter(table, keys_df, keys, num_words)
        .filter("_possible")
        .drop("_possible")
    )


def _probe_bloom_filter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    """Add ``_possible`` to ``table``: whether the row's key passes a Bloom filter of ``keys_df``.

    Each key sets three bits in a single word, which keeps the false positive rate low.
    """
    key_hash = _key_hash(table, keys, seed=0)
    one = lit(1).cast("long")
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_a, bit_b, bit_c = (
        call_function("shiftleft", one, offset) for offset in offsets
    )
    bloom_cols = {
        "_word": pmod(shiftright(key_hash, 18), lit(num_words)),
        "_mask": bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c),
    }
    bitmap = (
        keys_df.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    joined = table.withColumns(bloom_cols).join(
        broadcast(checkpoint(bitmap)), "_word", "left"
    )
    return joined.withColumn("_possible", expr("(_bits & _mask) <=> _mask")).drop(
        *bloom_cols, "_bits"
    )


def _key_hash(df: DataFrame, keys: Sequence[str], seed: int) -> Column:
    """Hash ``keys`` after casting to their types in ``df``, so both join sides hash identically."""
    types = dict(df.dtypes)
    cast_keys = ", ".join(f"try_cast({quoted(key)} AS {types[key]})" for key in keys)
    return expr(f"xxhash64({seed}, {cast_keys})")


def _find_hot_keys(df: DataFrame, key_hashes: Sequence[Column]) -> DataFrame:
    """Find the keys that would fill more than half a shuffle partition, and their salt counts.

    For each of ``key_hashes``, the number of hot keys is at most twice the partition count,
    which makes the result safe to broadcast.
    """
    max_splits = 2 * shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(estimated_bytes(df), 1))
    )
    sample = df.sample(fraction, seed=0).select(
        explode(array(*key_hashes)).alias("_hash")
    )
    counts = sample.groupBy("_hash").count()
    sample_size = counts.agg(F.sum("count") / len(key_hashes)).scalar()
    num_splits = ceil(col("count") * max_splits / sample_size)
    return checkpoint(
        counts.select("_hash", num_splits.alias("_splits")).filter("_splits > 1")
    )


def _with_salt_counts(
    df: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> DataFrame:
    joined = df.withColumn("_hash", key_hash).join(broadcast(hot_keys), "_hash", "left")
    return joined.drop("_hash").fillna({"_splits": 1})
