"""Connectors for external data: files in any format, catalog tables, databases and key-value stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tastewatch.sources.batches import BatchLog
from tastewatch.sources.folder import Folder
from tastewatch.sources.store import Table, range_partition_by_key
from tastewatch.workspace import scratch_scope

CATALOG_FORMAT = "table"
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")


@dataclass(frozen=True)
class Connector:
    """A Spark data source, such as ``csv`` or ``jdbc``, with its options. The ``table`` format uses the catalog."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read from a path or table name, auto-detecting :class:`Table` and :class:`BatchLog` directories."""
        if self.format == CATALOG_FORMAT:
            return spark.read.options(**self.options).table(location)
        if self.format in FILE_FORMATS:
            if (
                table := Table(
                    spark, location, format=self.format, options=self.options
                )
            ).exists():
                return table.read()
            if log := BatchLog.found_at(spark, location):
                return log.read()
        return spark.read.format(self.format).options(**self.options).load(location)

    def append(self, rows: DataFrame, location: str | None = None) -> None:
        """Append ``rows`` to the target. Keyed stores treat this as an upsert."""
        writer = rows.write.mode("append").options(**self.options)
        if self.format == CATALOG_FORMAT:
            writer.saveAsTable(location)
        else:
            writer.format(self.format).save(location)

    def replace(
        self, rows: DataFrame, location: str | None = None, key: Sequence[str] = ()
    ) -> None:
        """Replace previously written data with ``rows``, range-partitioned by ``key``.

        File and catalog targets keep their old data until the write completes, and no files are deleted.
        A store without a path, such as a database, uses its connector's overwrite mode.
        """
        options = dict(self.options)
        path = options.pop("path", None)
        if self.format == CATALOG_FORMAT:
            _replace_in_catalog(rows, location, key, path, options)
        elif self.format in FILE_FORMATS:
            Table(
                rows.sparkSession, location or path, key, self.format, options
            ).replace(rows)
        elif location or path:
            raise ValueError(
                f"overwriting a path as {self.format} might delete its files; append to it instead"
            )
        else:
            rows.write.format(self.format).options(**options).mode("overwrite").save()

    def inside(self, parent: str, name: str) -> str:
        """Return the qualified name or path of table ``name`` in the catalog database or directory ``parent``."""
        return (
            f"{parent}.{name}" if self.format == CATALOG_FORMAT else f"{parent}/{name}"
        )


@scratch_scope()
def _replace_in_catalog(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    path: str | None,
    options: Mapping[str, str],
) -> None:
    """Write to a new directory under ``path`` or the warehouse, and point the external table ``name`` at it."""
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, and replacing it would delete its data"
        )
    data_dir = Folder(
        spark, path or f"{spark.conf.get('spark.sql.warehouse.dir')}/exports/{name}"
    ).reserve("rows")
    range_partition_by_key(rows, key).write.options(**options).parquet(data_dir.path)
    if exists and spark.table(name).dtypes == rows.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {{files}}", files=data_dir.path)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, data_dir.path, "parquet", rows.schema)
    spark.catalog.refreshTable(name)
