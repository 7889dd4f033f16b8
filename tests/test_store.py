from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastewatch.sources import batches
from tastewatch.sources.batches import BatchLog, SnapshotStore
from tastewatch.sources.external import CATALOG_FORMAT, Connector
from tastewatch.sources.folder import Folder
from tastewatch.sources.store import Table, write_tables_by_column
from tests.compare import assert_same_rows
from tests.shop import create_df

SCHEMA = "key string, value int"


def test_unwritten_batch_log_has_schema_and_unwritten_table_raises(spark, tmp_path):
    assert BatchLog(spark, tmp_path, SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            create_df(spark, [("b", 2)], SCHEMA).withColumn(
                "value", F.raise_error("broken").cast("int")
            )
        )
    assert_same_rows(Table(spark, tmp_path).read(), [("a", 1)])


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = Table(spark, tmp_path, ["key"])
    table.replace(
        create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], SCHEMA)
    )
    table.upsert(
        create_df(spark, [("a", 6), (None, 7)], SCHEMA),
        cleared=create_df(spark, [("a",), ("c",)], "key string"),
    )
    assert_same_rows(table.read(), [("a", 6), ("b", 3), (None, 7)])
    table.upsert(create_df(spark, [("c", 8), ("a", 9)], SCHEMA))
    assert_same_rows(
        Table(spark, tmp_path).read(), [("a", 9), ("b", 3), ("c", 8), (None, 7)]
    )


def test_superseded_versions_are_retained_but_hidden_from_parquet_readers(
    spark, tmp_path
):
    for value in range(3):
        Table(spark, tmp_path).replace(create_df(spark, [("a", value)], SCHEMA))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("key", "value"), [("a", 2)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [("a", 2)]
    )
    assert len(list(tmp_path.glob("_superseded/*"))) == 2


def test_crash_between_renames_preserves_existing_rows(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path)
    original_move = Folder.move
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "move",
            lambda folder, name, *args: (
                1 / 0 if name == "rows" else original_move(folder, name, *args)
            ),
        )
        table.replace(create_df(spark, [("b", 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(create_df(spark, [("c", 3)], SCHEMA))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("c", 3, 2)])


def test_keyed_table_files_have_disjoint_key_ranges(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Table(spark, tmp_path, ["key"])
    table.replace(create_df(spark, [(f"k{n}", n) for n in range(500)], SCHEMA))
    file_ranges_df = (
        table.read().groupBy(F.input_file_name()).agg(F.min("key"), F.max("key"))
    )
    key_ranges = sorted(row[1:] for row in file_ranges_df.collect())
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )


def test_write_tables_by_column_splits_rows_in_single_pass(
    spark, tmp_path, written_plans
):
    tables = write_tables_by_column(
        create_df(spark, [("a", 1), ("b", 2), ("a", 3)], SCHEMA),
        tmp_path,
        "key",
        ["a", "b", "c"],
    )
    assert {name: table.read().count() for name, table in tables.items()} == {
        "a": 2,
        "b": 1,
        "c": 0,
    }
    assert len(written_plans) == 1


@pytest.mark.parametrize(
    ("key", "values"), [((), [0, 1]), (["key"], [1])], ids=["appends", "upserts"]
)
def test_batch_log_ignores_replayed_and_empty_batches(spark, tmp_path, key, values):
    for attempt, batch_id in enumerate((0, 1, 1, 0)):
        BatchLog(spark, tmp_path, SCHEMA, key).write(
            create_df(spark, [("a", attempt)], SCHEMA), batch_id
        )
    batch_log = BatchLog.found_at(spark, tmp_path)
    batch_log.write(create_df(spark, [], SCHEMA), 2)
    assert_same_rows(batch_log.read(), [("a", value) for value in values])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 0, 0), ("a", 1, 1)])
    assert batch_log.batch_ids() == [0, 1]


def test_snapshot_store_reads_previous_snapshot_and_prunes_only_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "KEPT_SNAPSHOTS", 2)
    SnapshotStore(spark, tmp_path, SCHEMA).write(None, 0)
    store = SnapshotStore(spark, tmp_path, SCHEMA)
    for batch_id in range(8, 12):
        store.write(
            create_df(spark, [("a", batch_id)], SCHEMA), batch_id, {"clock": batch_id}
        )
    assert store.batch_ids() == [0, 10, 11] and store.before(0).batch_id is None
    assert store.before(11).notes == {"clock": 10}
    assert_same_rows(store.before(11).rows, [("a", 10)])


@pytest.mark.parametrize("kind", [CATALOG_FORMAT, "parquet", "json"])
def test_export_overwrites_previous_export_even_after_failure(spark, tmp_path, kind):
    location = "exported" if kind == CATALOG_FORMAT else str(tmp_path)

    def read_export():
        return (
            spark.table(location)
            if kind == CATALOG_FORMAT
            else spark.read.load(location, kind)
        ).select("key", "value")

    old_df = create_df(spark, [("a", 1), ("b", 2)], SCHEMA)
    new_df = create_df(spark, [("a", 3)], SCHEMA)
    Connector(kind).replace(old_df, location, ["key"])
    with pytest.raises(PySparkException):
        Connector(kind).replace(
            new_df.withColumn("value", F.raise_error("broken").cast("int")), location
        )
    assert_same_rows(read_export(), old_df)
    for df in (new_df, new_df.withColumn("more", F.lit(1))):
        Connector(kind).replace(df, location, ["key"])
        assert_same_rows(read_export(), new_df)


def test_export_rejects_targets_where_overwrite_could_delete_files(spark, tmp_path):
    df = create_df(spark, [("a", 1)], SCHEMA)
    Connector(CATALOG_FORMAT).append(df, "managed")
    with pytest.raises(ValueError, match="not an external table"):
        Connector(CATALOG_FORMAT).replace(df, "managed")
    with pytest.raises(ValueError, match="might delete"):
        Connector("libsvm").replace(df, str(tmp_path))
