"""Data quality rules with severity levels, and an engine that evaluates them in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ordermart.errors import DataRejected
from ordermart.functions.repairs import round_hundredths
from ordermart.operators.dedup import mark_duplicates
from ordermart.sources.store import TableStore

# Critical failures fail the quality gate, High failures are reported, Medium failures only warn.
CRITICAL = "Critical"
HIGH = "High"
MEDIUM = "Medium"

_RULE_COUNTS_TYPE = (
    "struct<check: string, severity: string, passed: bigint, failed: bigint>"
)


@dataclass(frozen=True, eq=False)
class RowRule:
    """Row-level check: a row passes if ``passes`` is true, fails if false, is skipped if null."""

    name: str
    severity: str
    passes: Column

    def counts(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the passed and evaluated row counts."""
        return count_if(self.passes), count(self.passes)


@dataclass(frozen=True, eq=False)
class UniqueRule:
    """Uniqueness check: every occurrence of a ``key`` after the first fails. Nulls are equal."""

    name: str
    severity: str
    key: Column

    def counts(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the passed and evaluated row counts."""
        null_key = least(count_if(isnull(self.key)), lit(1))
        return count_distinct(self.key) + null_key, count("*")


Rule = RowRule | UniqueRule


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``row_count`` and a ``tallies`` array of pass/fail counts per rule."""
    entries = []
    for rule in rules:
        passed, evaluated = rule.counts()
        entry = struct(lit(rule.name), lit(rule.severity), passed, evaluated - passed)
        entries.append(entry.cast(_RULE_COUNTS_TYPE))
    return df.groupBy(*by).agg(
        count("*").alias("row_count"), array(*entries).alias("tallies")
    )


def report(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Return one result per group and rule: ``PASS``, or else ``WARN`` or ``FAIL`` by severity."""
    rule_counts = count_rule_results(df, rules, by).select(*by, inline("tallies"))
    pass_percent = expr("coalesce(try_divide(100 * passed, passed + failed), 0)")
    status = f"if(failed = 0, 'PASS', if(severity = '{MEDIUM}', 'WARN', 'FAIL'))"
    is_unique_rule = col("check").isin(
        [r.name for r in rules if isinstance(r, UniqueRule)]
    )
    return rule_counts.withColumns(
        {
            "pass_rate": round_hundredths(pass_percent),
            "status": expr(status),
            "note": when(
                is_unique_rule, expr("failed || ' duplicates found'")
            ).otherwise(""),
        }
    )


def summary(results: DataFrame) -> DataFrame:
    """Count a report's passes, warnings and Critical failures, and derive the gate status."""
    counts = results.selectExpr(
        "count_if(status = 'PASS') AS passes",
        "count_if(status = 'WARN') AS warnings",
        f"count_if(status = 'FAIL' AND severity = '{CRITICAL}') AS critical_failures",
    )
    return counts.withColumn("gate", expr("if(critical_failures > 0, 'FAIL', 'PASS')"))


def publish_report(store: TableStore, results: DataFrame) -> DataFrame:
    """Publish ``quality_report`` and ``quality_summary``, and return the stored report."""
    store.replace("quality_report", results)
    stored_report = store.read("quality_report")
    store.replace("quality_summary", summary(stored_report))
    store.publish()
    return stored_report


def gate(results: DataFrame) -> None:
    """Raise ``DataRejected`` listing all failed Critical rules, if there are any."""
    blocking = results.filter(f"status = 'FAIL' AND severity = '{CRITICAL}'").collect()
    if blocking:
        failures = ", ".join(
            f"{row['check']} ({row['failed']} rows)" for row in blocking
        )
        raise DataRejected(f"Critical quality checks failed: {failures}", len(blocking))


def failing_rows(
    df: DataFrame, rules: Sequence[Rule], order_col: str = "row_no"
) -> DataFrame:
    """Return each row of ``df`` once per rule it fails, with ``check`` and ``severity``.

    For uniqueness rules, the first row per key by ``order_col`` passes.
    """
    marked, failure_exprs = df, []
    for index, rule in enumerate(rules):
        if isinstance(rule, UniqueRule):
            marked = mark_duplicates(
                marked, rule.key, order_col, first=f"_first_{index}"
            )
            fails = col(order_col) > col(f"_first_{index}")
        else:
            fails = ~rule.passes
        failure_exprs.append(when(fails, struct(lit(rule.name), lit(rule.severity))))
    failures = inline(array(*failure_exprs)).alias("check", "severity")
    return marked.select(*df.columns, failures).filter("`check` IS NOT NULL")
