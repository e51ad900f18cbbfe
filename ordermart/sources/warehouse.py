"""The published star schema and the SQL namespace kept in sync with it."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, expr, lit, struct
from pyspark.sql.types import StructType

from ordermart.functions.dates import date_key_to_year_month, moment
from ordermart.functions.text import MISSING_TOKENS, MissingTokens
from ordermart.operators.dedup import last_per_key
from ordermart.operators.joins import estimated_bytes, semi_join
from ordermart.schema import (
    FACT_TABLE,
    FACT_COLUMNS,
    FEED_SCHEMA,
    STAR_SCHEMAS,
    VERSION_COLUMNS,
)
from ordermart.sources import views
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore

RECENT_CHANGES_TABLE = "fact_sales_changes"

# Compact recent changes into the monthly partitions once they exceed this fraction of the base
# size. Compaction only moves rows between files; query results are unaffected.
FOLD_AT_SHARE = 0.25

_VERSIONED_FACT_SCHEMA = StructType(
    [*STAR_SCHEMAS[FACT_TABLE], *(FEED_SCHEMA[c] for c in VERSION_COLUMNS)]
)

# A recent change supersedes its order's base row, except in months that were ``reloaded``
# after the change arrived.
_MERGE_ON_READ_SQL = """
    SELECT {columns} FROM {settled} AS settled LEFT ANTI JOIN {recent} AS recent
    ON settled.order_id <=> recent.order_id
        AND array_contains(recent.reloaded, settled.order_date_key DIV 100) IS NOT TRUE
    UNION ALL
    SELECT {columns} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id ORDER BY changed_at DESC, change_no DESC) AS age
        FROM {recent} WHERE array_contains(reloaded, order_date_key DIV 100) IS NOT TRUE
    ) WHERE age = 1"""


def order_months(fact: DataFrame) -> list[int]:
    """Collect the distinct order months (yyyyMM) in ``fact``. Low cardinality makes this safe."""
    return [
        row[0] for row in fact.select(date_key_to_year_month()).distinct().collect()
    ]


class Warehouse(TableStore):
    """Four dimension tables and a merge-on-read fact table partitioned by order month.

    Corrections can go back years, so almost any batch of changes touches every month. To keep
    load cost proportional to the batch size, changes are stored separately from the base data
    and merged on read, until :meth:`fold_changes` rewrites the affected partitions. External
    files may contain any month, and remain the source for months that have not been rewritten.

    Once set, ``namespace`` is persisted with the warehouse, and every later :meth:`publish`
    refreshes the SQL views in it.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        super().__init__(spark, root)
        self._namespace_is_new = bool(namespace) and namespace != self.marks.get(
            "namespace"
        )
        if namespace:
            self.marks["namespace"] = namespace

    @property
    def fact_marks(self) -> dict:
        """Fact table metadata since the last full load, reset when the table is replaced.

        ``unchanged`` means no base row has a version yet, so none can be newer than a change.
        """
        return self.marks.setdefault(FACT_TABLE, {})

    @property
    def missing_tokens(self) -> MissingTokens:
        """The tokens the last full load treated as null. Changes are parsed with the same ones."""
        return self.marks.get("missing_tokens", MISSING_TOKENS)

    def table(self, name: str) -> DataFrame:
        return (
            self.versioned_fact().select(*FACT_COLUMNS)
            if name == FACT_TABLE
            else self.read(name)
        )

    def star(self) -> dict[str, DataFrame]:
        """Return all five star schema tables from the same snapshot."""
        return {name: self.table(name) for name in STAR_SCHEMAS}

    def versioned_fact(self) -> DataFrame:
        """Return the fact table with each order's latest ``changed_at`` and ``change_no``."""
        return self._with_recent_changes(self._settled())

    def adopt_star(self, paths: Mapping[str, str]) -> None:
        """Register five external Parquet tables as the star schema, without copying them."""
        for name, schema in {
            **STAR_SCHEMAS,
            FACT_TABLE: _VERSIONED_FACT_SCHEMA,
        }.items():
            self.adopt(name, paths[name], schema)
        self._forget_old_fact()

    def take_star(self, entries: Mapping[str, dict]) -> None:
        """Switch to five tables already written to this store, given their manifest ``entries``."""
        self.entries.update(entries)
        self._forget_old_fact()

    def adopt_all(self, other: TableStore) -> None:
        """Shallow-clone ``other`` without inheriting its SQL namespace."""
        namespace = self.marks.get("namespace")
        super().adopt_all(other)
        self.marks["namespace"] = namespace

    def replace_fact(
        self, fact: DataFrame, keep_marks: Collection[str] = (), by_month: bool = False
    ) -> None:
        """Overwrite the fact table with ``fact``, preserving its version columns if present.

        Set ``by_month`` to skip the shuffle if ``fact`` is already clustered by month.
        """
        retained_marks = {
            key: value for key, value in self.fact_marks.items() if key in keep_marks
        }
        self._write_months(fact, by_month=by_month)
        self._forget_old_fact()
        self.fact_marks.update(
            retained_marks, unchanged="change_no" not in fact.columns
        )

    def replace_months(
        self, fact: DataFrame, months: Collection[int], by_month: bool = False
    ) -> None:
        """Overwrite only the partitions for ``months`` (yyyyMM) with ``fact``."""
        self._write_months(fact, months, by_month)
        self.fact_marks.pop("rows", None)
        if RECENT_CHANGES_TABLE in self:
            latest_df = last_per_key(
                self.read(RECENT_CHANGES_TABLE), ["order_id"], VERSION_COLUMNS
            )
            reloaded_months = array_union(
                "reloaded", lit(list(months)).cast("array<int>")
            )
            self.replace(
                RECENT_CHANGES_TABLE, latest_df.withColumn("reloaded", reloaded_months)
            )

    def merge_orders(self, changes_df: DataFrame) -> DataFrame:
        """Upsert versioned fact rows by order ID, keeping the existing row if it is newer.

        Returns the rows as written. Some stale rows are filtered out, but not necessarily all.
        """
        changes_df = changes_df.to(_VERSIONED_FACT_SCHEMA)
        if not self.fact_marks.get("unchanged"):
            changes_df = self._without_outdated(materialize(changes_df))
        updates_df = changes_df.withColumn("reloaded", array().cast("array<int>"))
        appended_df = self.append(RECENT_CHANGES_TABLE, updates_df)
        self.fact_marks.pop("rows", None)
        changes_bytes, base_bytes = (
            estimated_bytes(self.read(name))
            for name in (RECENT_CHANGES_TABLE, FACT_TABLE)
        )
        if changes_bytes > FOLD_AT_SHARE * base_bytes:
            self.fold_changes()
        return appended_df.drop("reloaded")

    def fold_changes(self) -> None:
        """Compact recent changes into the affected monthly partitions without altering results."""
        if RECENT_CHANGES_TABLE not in self:
            return
        changes_df = self.read(RECENT_CHANGES_TABLE).drop("reloaded")
        superseded_df = semi_join(self._settled(), changes_df, ["order_id"])
        months = order_months(changes_df.unionByName(superseded_df))
        if months:
            self._write_months(self._with_recent_changes(self._settled(months)), months)
            self.fact_marks["unchanged"] = False
        del self.entries[RECENT_CHANGES_TABLE]

    def compact(self) -> None:
        """Compact tables, moving recent changes and external fact rows into monthly partitions."""
        self.fold_changes()
        if FACT_TABLE in self and self.folders(FACT_TABLE, partitions=()):
            self._write_months(self._settled(months=()), months=())
            monthly_folders = {
                folder: month
                for folder, month in self._held(FACT_TABLE).items()
                if month
            }
            self.entries[FACT_TABLE]["folders"] = monthly_folders
        super().compact()

    def publish(self) -> None:
        super().publish()
        self._namespace_is_new = False
        self.update_views()

    def update_views(self) -> None:
        """Point the views in the namespace, if set, at this version, which must be published.

        No-op loads also call this, in case an earlier run stopped before refreshing the views.
        """
        if self._namespace_is_new:
            self.publish()
        elif (namespace := self.marks.get("namespace")) and FACT_TABLE in self:
            table_queries = {name: self._table_sql(name) for name in STAR_SCHEMAS}
            views.create_views(
                self.spark, namespace, f"{self.root}/_namespace", table_queries
            )

    def _table_sql(self, name: str) -> str:
        schema = STAR_SCHEMAS[name]
        if name != FACT_TABLE:
            return views.parquet_sql(self.root, self.folders(name), schema)
        external_folders, monthly_folders, external_filter = self._fact_files()
        queries = [
            views.parquet_sql(self.root, folders, schema)
            for folders in (external_folders, monthly_folders)
        ]
        base_sql = f"SELECT * FROM ({queries[0]}) WHERE {external_filter} UNION ALL {queries[1]}"
        if RECENT_CHANGES_TABLE not in self:
            return base_sql
        changes_source = self.folders(RECENT_CHANGES_TABLE), self._schema(
            RECENT_CHANGES_TABLE
        )
        changes_sql = views.parquet_sql(self.root, *changes_source)
        columns = ", ".join(schema.names)
        return _MERGE_ON_READ_SQL.format(
            columns=columns, settled=f"({base_sql})", recent=f"({changes_sql})"
        )

    def _fact_files(
        self, months: Collection[int] | None = None
    ) -> tuple[list, list, str]:
        """Return external folders, monthly folders and a SQL filter for current external rows."""
        external_folders = self.folders(FACT_TABLE, partitions=())
        monthly_folders = [
            folder
            for folder in self.folders(FACT_TABLE, months)
            if folder not in external_folders
        ]
        rewritten_months = ", ".join(
            map(str, self.fact_marks.get("rewritten_months", []))
        )
        return (
            external_folders,
            monthly_folders,
            f"order_date_key DIV 100 NOT IN ({rewritten_months or 0})",
        )

    def _settled(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the base fact rows, without recent changes, optionally limited to ``months``.

        An empty ``months`` selects only the external rows that have not been rewritten.
        """
        external_folders, monthly_folders, external_filter = self._fact_files(months)
        if not external_folders:
            return self._read_folders(FACT_TABLE, monthly_folders)
        external_df = self._read_folders(FACT_TABLE, external_folders).filter(
            external_filter
        )
        external_df = (
            external_df.filter(date_key_to_year_month().isin(list(months)))
            if months
            else external_df
        )
        return (
            external_df.union(self._read_folders(FACT_TABLE, monthly_folders))
            if monthly_folders
            else external_df
        )

    def _with_recent_changes(self, settled: DataFrame) -> DataFrame:
        if RECENT_CHANGES_TABLE not in self:
            return settled
        merge_sql = _MERGE_ON_READ_SQL.replace(
            "{columns}", ", ".join(_VERSIONED_FACT_SCHEMA.names)
        )
        return self.spark.sql(
            merge_sql, settled=settled, recent=self.read(RECENT_CHANGES_TABLE)
        )

    def _without_outdated(self, changes_df: DataFrame) -> DataFrame:
        """Drop changes that are older than their order's base row.

        Only base rows changed since the earliest change can be newer, so most files are skipped.
        """
        min_changed_at = moment(changes_df.agg(F.min("changed_at")).first()[0])
        version = struct(*VERSION_COLUMNS)
        candidates_df = self._settled().filter(col("changed_at") >= min_changed_at)
        base_versions_df = candidates_df.select(
            col("order_id").alias("held_id"), version.alias("held")
        )
        is_stale = expr("order_id = held_id") & (col("held") > version)
        return changes_df.join(base_versions_df, is_stale, "left_anti")

    def _write_months(
        self,
        fact: DataFrame,
        months: Collection[int] | None = None,
        by_month: bool = False,
    ) -> None:
        self.replace_partitions(
            FACT_TABLE,
            fact.to(_VERSIONED_FACT_SCHEMA),
            date_key_to_year_month(),
            months,
            by_month,
        )
        rewritten_months = {
            *self.fact_marks.get("rewritten_months", []),
            *(months or []),
        }
        self.fact_marks["rewritten_months"] = sorted(rewritten_months)

    def _forget_old_fact(self) -> None:
        self.entries.pop(RECENT_CHANGES_TABLE, None)
        self.marks[FACT_TABLE] = {"unchanged": True}
