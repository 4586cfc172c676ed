"""Catalog view that exposes a published table to dashboards and other SQL clients.

``<name>_versions`` is an external table over all stored versions, and ``<name>`` is a view that
selects the current ones. Altering the view is a single catalog operation no matter how many
partitions changed, and clients in other sessions see the new version without a ``REFRESH``.
"""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import SparkSession

from trackside.sources.layout import TableSpec
from trackside.sources.versions import PartitionVersion


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogView:
    """Catalog entries for the table at ``path``, created if missing. Raises on a name conflict."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        columns: Sequence[str],
        path: str,
        name: str,
    ) -> None:
        self._spark = spark
        self._partition = spec.partition
        self._about = f"Published from {path}"
        self._name = f"`{spark.catalog.currentDatabase()}`.{name}"
        self._versions = f"{self._name}_versions"
        # Expose the partition column even if it is not declared, to allow partition pruning.
        view_cols = dict.fromkeys(
            [*columns, spec.partition.name] if spec.partition else columns
        )
        self._select = f"SELECT {', '.join(view_cols)} FROM {self._versions}"
        # Partition versions registered in the external table.
        self.entered: set[PartitionVersion] = set()
        comment = f"COMMENT {_sql_literal(self._about)}"
        if self._exists(self._versions):
            partition_rows = spark.sql(f"SHOW PARTITIONS {self._versions}").collect()
            self.entered = {PartitionVersion.at(path) for (path,) in partition_rows}
        else:
            layout_ddl = _table_layout_ddl(spec, columns, path)
            spark.sql(f"CREATE TABLE {self._versions} {layout_ddl} {comment}")
        if not self._exists(self._name):
            spark.sql(
                f"CREATE VIEW {self._name} {comment} AS {self._select} WHERE false"
            )

    def show(self, current_versions: Set[PartitionVersion]) -> None:
        """Point the view at ``current_versions``.

        The filter lists only superseded versions, which are soon dropped, so it does not grow
        with the table.
        """
        if add_clauses := " ".join(
            map(self._partition_clause, current_versions - self.entered)
        ):
            self._spark.sql(
                f"ALTER TABLE {self._versions} ADD IF NOT EXISTS {add_clauses}"
            )
            self.entered |= current_versions
        if not self.entered:
            return
        is_current = f"version <= {max(self.entered).version}"
        if superseded := self.entered - current_versions:
            partition_expr = self._partition.name if self._partition else "''"
            excluded = ", ".join(
                _sql_literal(f"{old.version}/{old.value}") for old in superseded
            )
            is_current += (
                f" AND concat(version, '/', {partition_expr}) NOT IN ({excluded})"
            )
        self._spark.sql(f"ALTER VIEW {self._name} AS {self._select} WHERE {is_current}")

    def forget(self, versions: Set[PartitionVersion]) -> None:
        """Drop superseded partition versions from the catalog without deleting their files."""
        if drop_clauses := ", ".join(map(self._partition_clause, versions)):
            self._spark.sql(
                f"ALTER TABLE {self._versions} DROP IF EXISTS {drop_clauses}"
            )
            self.entered = self.entered - versions

    def _exists(self, name: str) -> bool:
        if not self._spark.catalog.tableExists(name):
            return False
        if self._spark.catalog.getTable(name).description != self._about:
            raise ValueError(f"the name {name} is taken; use another database")
        return True

    def _partition_clause(self, part: PartitionVersion) -> str:
        value = (
            f", {self._partition.name} = {_sql_literal(part.value)}"
            if self._partition
            else ""
        )
        return f"PARTITION (version = {part.version}{value})"


def _table_layout_ddl(spec: TableSpec, columns: Sequence[str], path: str) -> str:
    column_defs = [spec.columns, "version int"]
    partition_cols = ["version"]
    if spec.partition:
        partition_cols.append(spec.partition.name)
        if spec.partition.name not in columns:
            column_defs.append(f"{spec.partition.name} {spec.partition.type}")
    options = {**spec.read_options, "path": path}
    options_sql = ", ".join(
        f"{key} {_sql_literal(value)}" for key, value in options.items()
    )
    return (
        f"({', '.join(column_defs)}) USING {spec.format} OPTIONS ({options_sql})"
        f" PARTITIONED BY ({', '.join(partition_cols)})"
    )
