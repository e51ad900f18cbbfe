"""Quality gates per posting batch, so that one failing batch doesn't block the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.text import null_if_missing
from ordermart.operators.joins import lookup
from ordermart.quality.catalog import export_rules
from ordermart.quality.rules import CRITICAL, HIGH, count_rule_results
from ordermart.sources.store import TableStore


def validate_batches(raw: DataFrame) -> DataFrame:
    """Run the export checks per batch, treating rows without a batch ID as a separate batch."""
    normalized_df = raw.withColumn("sap_batch_id", null_if_missing("sap_batch_id"))
    rule_counts = count_rule_results(normalized_df, export_rules(), by=["sap_batch_id"])
    failures = expr("filter(tallies, t -> t.failed > 0)")
    batch_results = rule_counts.withColumn("failures", failures).selectExpr(
        "sap_batch_id",
        "row_count",
        "size(tallies) - size(failures) AS checks_passed",
        f"size(filter(failures, t -> t.severity = '{CRITICAL}')) AS critical_failures",
        f"size(filter(failures, t -> t.severity = '{HIGH}')) AS high_failures",
        "array_join(sort_array(failures.`check`), '|') AS failed_checks",
    )
    return batch_results.withColumn(
        "gate", expr("if(critical_failures > 0, 'FAIL', 'PASS')")
    )


def publish_gated_rows(
    store: TableStore, raw: DataFrame, batch_results: DataFrame
) -> None:
    """Publish unmodified export rows to ``passing_rows`` or ``failing_rows`` by batch result."""
    destinations = batch_results.selectExpr(
        "sap_batch_id AS batch",
        "if(gate = 'PASS', 'passing_rows', 'failing_rows') AS destination",
    )
    keyed_df = raw.withColumn("batch", null_if_missing("sap_batch_id"))
    routed_df = lookup(keyed_df, destinations, ["batch"], spread_by="row_no").drop(
        "batch"
    )
    table_schemas = dict.fromkeys(
        ["passing_rows", "failing_rows"], routed_df.drop("destination").schema
    )
    store.route(routed_df, "destination", table_schemas)
    store.publish()
