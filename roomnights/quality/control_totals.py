"""Incrementally computed control totals for partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from roomnights.schemas import Table
from roomnights.sources.warehouse import Warehouse


class ControlTotals:
    """Caches per-partition sums and rescans only the partitions that have changed."""

    def __init__(self, table: Table, **amounts: Column) -> None:
        self._table, self._amounts = table, amounts
        self._folders: dict[str, list[str]] = {}
        self._sums: dict[str, Row] = {}

    def of(self, warehouse: Warehouse) -> dict[str, float]:
        """Sum each amount over the table's current rows, treating nulls as 0."""
        warehouse.adopt(self._table)
        partition_dirs = warehouse.partitions(self._table)
        partition_column = self._table.partition_by
        if changed := {
            name
            for name in partition_dirs
            if partition_dirs[name] != self._folders.get(name)
        }:
            partition = concat(
                lit(f"{partition_column}="), col(partition_column).cast("string")
            ).alias("partition")
            sums = (F.sum(amount).alias(name) for name, amount in self._amounts.items())
            rows = (
                warehouse.read_partitions(self._table, changed)
                .groupBy(partition)
                .agg(*sums)
                .collect()
            )
            self._sums |= {row.partition: row for row in rows}
        self._folders = partition_dirs
        return {
            name: sum(self._sums[partition][name] or 0 for partition in partition_dirs)
            for name in self._amounts
        }
