"""Find pairs of strings with a Levenshtein distance of 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from ordermart.functions.text import quoted
from ordermart.operators.joins import shuffle_partitions
from ordermart.sources.scratch import checkpoint


def find_pairs_one_edit_apart(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Pair the rows whose ``column`` differs by one inserted, deleted or replaced code point.

    Strings must be unique per ``within`` group, and are only paired within that group.
    Each pair is returned once, as the structs ``a`` and ``b`` with the smaller string in ``a``.

    Uses symmetric deletion: a string's variants are itself and its single-character deletions.
    Two strings are one edit apart if and only if they share a variant with the same deletion
    position, or with one of them unmodified. The number of strings that can share a variant is
    bounded by its length and the alphabet, regardless of group size.
    """
    text_col = quoted(column)
    groups = [quoted(name) for name in within]
    # Each row explodes into many, so the input must not be concentrated in a few partitions.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *within, column)
    rows = checkpoint(repartitioned.withColumn("_id", monotonically_increasing_id()))

    # Deletion position 0 leaves the string unchanged.
    variant_sql = f"left({text_col}, _cut - 1) || substr({text_col}, _cut + 1)"
    deletions = rows.withColumn(
        "_cut", expr(f"explode(sequence(0, length({text_col})))")
    )
    variants = deletions.selectExpr(
        "_id", "_cut", f"xxhash64({', '.join([*groups, variant_sql])})"
    )
    # There are many more variants than Spark estimates, so they must not be broadcast.
    candidates = (
        variants.toDF("id_a", "cut_a", "pattern")
        .join(variants.toDF("id_b", "cut_b", "pattern").hint("merge"), "pattern")
        .filter("id_a < id_b AND (cut_a = cut_b OR least(cut_a, cut_b) = 0)")
        .select("id_a", "id_b")
        .distinct()
    )
    structs = rows.select("_id", struct(*df.columns))
    pairs = candidates.join(structs.toDF("id_a", "x"), "id_a").join(
        structs.toDF("id_b", "y"), "id_b"
    )
    # Variants were joined by hash, so verify each pair on the actual values to rule out collisions.
    checks = [
        f"levenshtein(x.{text_col}, y.{text_col}, 1) = 1",
        *(f"x.{g} <=> y.{g}" for g in groups),
    ]
    return pairs.filter(" AND ".join(checks)).selectExpr(
        f"if(x.{text_col} < y.{text_col}, x, y) AS a",
        f"if(x.{text_col} < y.{text_col}, y, x) AS b",
    )
