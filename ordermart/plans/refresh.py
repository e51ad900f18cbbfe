"""Daily full refresh: build, validate and publish a star schema from a full CSV export."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, map_from_arrays, struct

from ordermart.errors import DataRejected, TargetBusy
from ordermart.functions.text import MISSING_TOKENS, MissingTokens
from ordermart.model import cleaning
from ordermart.model.star import build_dimension, build_fact
from ordermart.quality import loads, rules
from ordermart.quality.catalog import export_rules
from ordermart.schema import DIMENSIONS, FACT_TABLE, STAR_SCHEMAS, Dimension
from ordermart.session import run_concurrently, map_concurrently
from ordermart.sources.csv_files import read_export, require_non_empty
from ordermart.sources.files import FileSystem
from ordermart.sources.lock import exclusive_run
from ordermart.sources.store import TableStore
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("extract", "quality", "transform", "load", "validate")
GATE_MODES = ("strict", "report")

_FILES_DIGEST = "bit_xor(xxhash64(path, length, modificationTime))"


class RefreshFailed(Exception):
    """Raised when a step fails and later steps are skipped. ``record`` holds the run's outputs.

    ``rejected`` is true for data validation failures, where ``problems`` is the problem count.
    For any other error, ``problems`` is ``None``.
    """

    def __init__(self, step: str, cause: Exception, record: TableStore):
        super().__init__(f"Step '{step}' failed: {cause} (see {record.root})")
        self.step = step
        self.rejected = isinstance(cause, DataRejected)
        self.problems = cause.problems if self.rejected else None
        self.record = record


@dataclass
class DailyRefresh:
    """Rebuild the warehouse at ``target`` from the CSV ``export``.

    With the ``strict`` gate, a Critical quality failure or an unparseable order fails the run
    before the load; with ``report`` they are only recorded. ``bounds`` sets the expected row count
    ranges. ``missing`` lists the tokens treated as null, and ``read_options`` are passed to
    :func:`read_export`. If ``namespace`` is set, the tables are exposed there as SQL views.

    Each run stores its state under ``target/runs``: the completed steps and the tables
    ``export``, ``quality_report``, ``quality_summary``, ``quarantine`` and ``load_counts``.
    A rerun on the same export resumes from the first incomplete step. Readers see the previous
    version until all five new tables are written and their row counts are validated.
    """

    spark: SparkSession
    export: str
    target: str
    gate: Literal["strict", "report"] = "strict"
    bounds: loads.Bounds | None = None
    namespace: str | None = None
    missing: MissingTokens = MISSING_TOKENS
    read_options: Mapping[str, Any] = field(default_factory=dict)
    retries: int = 2
    retry_delay_seconds: float = 300

    def __post_init__(self) -> None:
        if self.gate not in GATE_MODES:
            raise ValueError(f"gate must be one of {GATE_MODES}, not {self.gate!r}")

    def run(self) -> TableStore:
        """Run the remaining steps and return the run's store, or raise :class:`RefreshFailed`."""
        with exclusive_run(self.spark, self.target):
            run_dir = f"{self.target}/runs/{self._run_name()}"
            if "validate" in TableStore(self.spark, run_dir).marks.get("finished", []):
                Warehouse(self.spark, self.target, self.namespace).update_views()
            step_fns = (
                self.extract,
                self.check_quality,
                self.transform,
                self.load,
                self.validate,
            )
            for step, step_fn in zip(STEPS, step_fns):
                try:
                    self._attempt(run_dir, step, step_fn)
                except Exception as error:
                    raise RefreshFailed(
                        step, error, TableStore(self.spark, run_dir)
                    ) from error
            return TableStore(self.spark, run_dir)

    def extract(self, run_store: TableStore) -> None:
        """Parse the export once for all later steps. Fail if it is empty or missing columns."""
        run_store.replace(
            "export", read_export(self.spark, self.export, **self.read_options)
        )
        require_non_empty(run_store.read("export"))

    def check_quality(self, run_store: TableStore) -> None:
        """Run all quality checks and save the report before enforcing the quality gate."""
        check_results = rules.report(
            run_store.read("export"), export_rules(self.missing)
        )
        report = rules.publish_report(run_store, check_results)
        if self.gate == "strict":
            rules.gate(report)

    def transform(self, run_store: TableStore) -> None:
        """Parse and deduplicate orders, quarantine invalid ones and compute the median price."""
        run_store.replace(
            "first_rows", cleaning.first_rows(run_store.read("export"), self.missing)
        )
        deduplicated = run_store.read("first_rows")
        valid_orders = cleaning.get_valid_rows(deduplicated)
        run_store.marks["fill_price"], run_store.marks["orders"], _ = run_concurrently(
            self.spark,
            lambda: cleaning.median_price(valid_orders),
            valid_orders.count,
            lambda: run_store.replace(
                "quarantine", cleaning.get_quarantined_rows(deduplicated)
            ),
        )
        if self.gate == "strict":
            cleaning.require_empty_quarantine(run_store.read("quarantine"))

    def load(self, run_store: TableStore) -> None:
        """Write the dimension and fact tables without publishing them, and reconcile row counts."""
        warehouse = Warehouse(self.spark, self.target)
        valid_orders = cleaning.get_valid_rows(run_store.read("first_rows"))
        orders = cleaning.repair_orders(valid_orders, run_store.marks["fill_price"])

        if "dimensions" not in run_store.marks:
            run_store.marks["members"] = self.write_dimensions(warehouse, orders)
            run_store.marks["dimensions"] = {
                d.table: warehouse.entries[d.table] for d in DIMENSIONS
            }
            run_store.publish()
        warehouse.entries.update(run_store.marks["dimensions"])
        self.write_fact(warehouse, orders)

        _validate_row_counts(
            run_store,
            warehouse,
            {**run_store.marks["members"], FACT_TABLE: run_store.marks["orders"]},
        )
        run_store.marks["star"] = {
            name: warehouse.entries[name] for name in STAR_SCHEMAS
        }

    def write_dimensions(
        self, warehouse: Warehouse, orders: DataFrame
    ) -> dict[str, int]:
        """Write the four dimensions and return the number of rows built for each."""

        def write_dimension(dimension: Dimension) -> int:
            table = build_dimension(orders, dimension, stored=True)
            warehouse.replace(dimension.table, table)
            return table.count()

        return {
            d.table: count
            for d, count in map_concurrently(
                self.spark, DIMENSIONS, write_dimension
            ).items()
        }

    def write_fact(self, warehouse: Warehouse, orders: DataFrame) -> None:
        dimensions = {d: warehouse.read(d.table) for d in DIMENSIONS}
        warehouse.replace_fact(
            build_fact(orders, dimensions, by_month=True), by_month=True
        )

    def validate(self, run_store: TableStore) -> None:
        """Check row counts against ``bounds``, then publish all five tables atomically."""
        warehouse = Warehouse(self.spark, self.target, self.namespace)
        run_name = run_store.root.rpartition("/")[2]
        if _get_publishing_run(warehouse) == run_name:
            warehouse.update_views()
            return
        warehouse.take_star(run_store.marks["star"])
        if self.bounds:
            loads.require_row_counts(
                loads.row_count_report(warehouse.star(), self.bounds)
            )
        warehouse.marks["missing_tokens"] = self.missing
        warehouse.marks["refresh"] = {"run": run_name, "version": warehouse.version + 1}
        warehouse.publish()

    def _attempt(
        self, run_dir: str, step: str, step_fn: Callable[[TableStore], None]
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            run_store = TableStore(self.spark, run_dir)
            completed_steps = run_store.marks.setdefault("finished", [])
            if step in completed_steps:
                return
            try:
                step_fn(run_store)
                completed_steps.append(step)
                run_store.publish()
                log.info("Step '%s' finished", step)
                return
            except (DataRejected, TargetBusy):
                raise
            except Exception:
                if not retries_left:
                    raise
                log.exception("Step '%s' failed; %d retries left", step, retries_left)
                time.sleep(self.retry_delay_seconds)

    def _run_name(self) -> str:
        """Return a run name that is stable until the export files, settings or target change."""
        files_digest = None
        if FileSystem(self.spark, self.export).last_matching(self.export):
            files = self.spark.read.format("binaryFile").load(self.export)
            (files_digest,) = files.selectExpr(_FILES_DIGEST).first()
        settings = (
            files_digest,
            self.gate,
            sorted(self.read_options.items()),
            self.bounds,
            self.missing,
        )
        digest = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
        warehouse = Warehouse(self.spark, self.target)
        publishing_run = _get_publishing_run(warehouse)
        return (
            publishing_run
            if publishing_run.endswith(digest)
            else f"{warehouse.version + 1:010}-{digest}"
        )


def step_report(
    warehouse: Warehouse, failure: RefreshFailed | None = None
) -> DataFrame:
    """Return the status of each step along with the published fact table's row count."""
    statuses = dict.fromkeys(STEPS, ("success", 0))
    if failure:
        statuses.update(
            dict.fromkeys(STEPS[STEPS.index(failure.step) :], ("skipped", None))
        )
        statuses[failure.step] = "failed", failure.problems
    step_structs = (
        struct(lit(step_no), lit(step), lit(status), lit(problems).cast("long"))
        for step_no, (step, (status, problems)) in enumerate(statuses.items(), start=1)
    )
    fact = (
        warehouse.table(FACT_TABLE)
        if FACT_TABLE in warehouse
        else warehouse.spark.range(0)
    )
    return fact.selectExpr("count(*) AS fact_rows").select(
        inline(array(*step_structs)).alias("step_no", "step", "status", "problems"),
        "fact_rows",
    )


def _get_publishing_run(warehouse: Warehouse) -> str:
    """Return the name of the refresh run that published the current version, or "" if none did."""
    metadata = warehouse.marks.get("refresh", {})
    return metadata["run"] if metadata.get("version") == warehouse.version else ""


def _validate_row_counts(
    run_store: TableStore, warehouse: Warehouse, expected_counts: Mapping[str, int]
) -> None:
    rows_built = map_from_arrays(
        lit(list(expected_counts)), lit(list(expected_counts.values()))
    )
    counts = loads.row_counts(warehouse.star()).select(
        "table_name",
        rows_built[col("table_name")].cast("long").alias("rows_built"),
        expr("row_count AS rows_loaded"),
        expr("sum(row_count) OVER () AS total_loaded"),
    )
    run_store.replace("load_counts", counts)
    run_store.publish()
    mismatches = (
        run_store.read("load_counts").filter("rows_loaded != rows_built").collect()
    )
    if mismatches:
        raise RuntimeError(f"Rows loaded differ from rows built: {mismatches}")
