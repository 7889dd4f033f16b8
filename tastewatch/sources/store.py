"""Versioned result tables, stored as plain Parquet and fully rewritten on each write.

Overwriting a directory loses the old data if the write is interrupted. A :class:`Table` is therefore written to a
hidden staging directory, which is then renamed to ``table_version=<n>``. Only the current version is visible, so any
Parquet reader can read the table directory. Earlier versions move to ``_superseded`` for the owner to clean up.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastewatch.sources.folder import Folder
from tastewatch.workspace import run_in_parallel, materialize, scratch_scope

VERSION_COLUMN = "table_version"
SUPERSEDED_MARKER = "_superseded"
TABLE_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class TableVersion:
    """A full snapshot of a table, with metadata supplied by the writer."""

    number: int
    path: str
    schema: dict[str, Any]
    notes: dict[str, Any]


class Table:
    """A result table. With a ``key``, files are range-partitioned and sorted by key, and rows can be upserted.

    Set ``format`` and ``options`` to export in a file format other than Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        key: Sequence[str] = (),
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.key = list(key)
        self._source = {"format": format, **(options or {})}
        self._folder = Folder(spark, path)

    def version(self) -> TableVersion | None:
        """Return the current version, or the latest superseded one if a commit was interrupted between renames."""
        for folder in (self._folder, self._folder / SUPERSEDED_MARKER):
            if versions := folder.numbers(VERSION_COLUMN):
                version_dir = folder / f"{VERSION_COLUMN}={versions[-1]}"
                return TableVersion(
                    versions[-1],
                    version_dir.path,
                    **json.loads(version_dir.read_text(TABLE_METADATA_FILE)),
                )
        return None

    def exists(self) -> bool:
        return self.version() is not None

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read ``version``, defaulting to the current one. The DataFrame becomes stale once the table is replaced."""
        if not (version := version or self.version()):
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        schema = StructType.fromJson(version.schema)
        return self.spark.read.load(version.path, schema=schema, **self._source).to(
            schema.toNullable()
        )

    @scratch_scope()
    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        with self._folder.draft() as staging:
            range_partition_by_key(rows, self.key).write.save(
                (staging / "rows").path, **self._source
            )
            self._adopt(staging, "rows", rows.schema, notes or {})

    @scratch_scope()
    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Rewrite the table, deleting existing rows whose key is in ``rows`` or ``cleared`` and inserting ``rows``."""
        if not self.key:
            raise ValueError("an upsert needs a keyed table")
        if version := self.version():
            existing_df = self.read(version)
            rows = materialize(rows)
            changed_keys = (
                (rows if cleared is None else rows.unionByName(cleared, True))
                .select(*self.key)
                .distinct()
            )
            join_condition = [
                existing_df[column].eqNullSafe(changed_keys[column])
                for column in self.key
            ]
            rows = existing_df.join(
                changed_keys, join_condition, "left_anti"
            ).unionByName(rows)
        self.replace(rows, version.notes if version else None)

    def _adopt(
        self, staging: Folder, name: str, schema: StructType, notes: Mapping[str, Any]
    ) -> None:
        (staging / name).publish_text(
            TABLE_METADATA_FILE,
            json.dumps({"schema": schema.jsonValue(), "notes": dict(notes)}),
        )
        previous = self.version()
        for version_number in self._folder.numbers(VERSION_COLUMN):
            self._folder.move(
                f"{VERSION_COLUMN}={version_number}", self._folder / SUPERSEDED_MARKER
            )
        staging.move(
            name,
            self._folder,
            f"{VERSION_COLUMN}={previous.number + 1 if previous else 1}",
        )


def range_partition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``rows`` by ``key`` so that a lookup reads only one file.

    The input is materialized first because sampling the range boundaries takes an extra pass.
    """
    return (
        materialize(rows).repartitionByRange(*key).sortWithinPartitions(*key)
        if key
        else rows
    )


def write_tables(
    spark: SparkSession, output: str | PathLike, results: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Write the results in parallel, each replacing the table at ``output/<name>``."""
    tables = {name: Table(spark, f"{output}/{name}") for name in results}
    run_in_parallel(
        spark, [partial(tables[name].replace, df) for name, df in results.items()]
    )
    return tables


def write_tables_by_column(
    rows: DataFrame, output: str | PathLike, column: str, names: Sequence[str]
) -> dict[str, Table]:
    """Replace each table ``output/<name>`` with the rows where ``column`` equals its name, in a single pass."""
    tables = {name: Table(rows.sparkSession, f"{output}/{name}") for name in names}
    with Folder(rows.sparkSession, output).draft() as staging:
        rows.withColumn("table_name", F.col(column)).write.partitionBy(
            "table_name"
        ).parquet(staging.path)
        for name, table in tables.items():
            table._adopt(staging, f"table_name={name}", rows.schema, {})
    return tables
