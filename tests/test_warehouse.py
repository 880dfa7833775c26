"""Tests for atomic multi-table commits and for shared scratch storage and its cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from martwright.concurrency import run_concurrently
from martwright.operators import partitions
from martwright.schema import BIGINT, INT, Field, Table
from martwright.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from martwright.sources.warehouse import Warehouse
from tests.support import rows

UNPARTITIONED_TABLE = Table("plain", (Field("id", BIGINT),), key=("id",))
PARTITIONED_TABLE = Table(
    "yearly",
    (Field("year", INT), Field("id", BIGINT), Field("n", BIGINT)),
    key=("id",),
    partition_by="year",
)


def make_yearly_df(spark, *records):
    return spark.createDataFrame(records, PARTITIONED_TABLE.schema)


def get_partition_files(warehouse, year):
    return set(warehouse.read(PARTITIONED_TABLE, [year]).inputFiles())


def test_failed_write_commits_nothing(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.append(UNPARTITIONED_TABLE, spark.range(3))
        txn.save(
            "broken", spark.range(3).selectExpr("string(raise_error('lost')) AS text")
        )
        txn.notes["step"] = 1
    reopened = Warehouse(spark, warehouse.location)
    assert (reopened.version, reopened.table_names, reopened.notes) == (0, [], {})
    assert any("/plain/" in folder for folder in reopened.unused_folders())


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, warehouse):
    warehouse.save({"plain": spark.range(3)})
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)
    with warehouse.change() as txn:
        txn.replace(UNPARTITIONED_TABLE, snapshot_df.selectExpr("id + 10 AS id"))
        txn.append(UNPARTITIONED_TABLE, spark.range(1))
    assert rows(snapshot_df) == [(0,), (1,), (2,)]
    assert rows(Warehouse(spark, warehouse.location).read(UNPARTITIONED_TABLE)) == [
        (0,),
        (10,),
        (11,),
        (12,),
    ]
    assert warehouse.highest_key(UNPARTITIONED_TABLE) == 12
    assert len(warehouse.unused_folders()) == 1


def test_writer_with_stale_snapshot_is_rejected(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.location)
    warehouse.create(UNPARTITIONED_TABLE)
    with pytest.raises(RuntimeError, match="Another job"):
        stale_writer.create(PARTITIONED_TABLE)


def test_create_and_drop_are_idempotent(warehouse):
    for _ in range(2):
        warehouse.create(UNPARTITIONED_TABLE)
    assert (warehouse.version, warehouse.read(UNPARTITIONED_TABLE).schema) == (
        1,
        UNPARTITIONED_TABLE.schema,
    )
    for _ in range(2):
        warehouse.drop(UNPARTITIONED_TABLE.name)
    assert warehouse.version == 2
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_TABLE)


def test_columns_must_match_declared_schema(spark, warehouse):
    warehouse.save({PARTITIONED_TABLE.name: spark.range(1)})
    with pytest.raises(ValueError, match="other columns"):
        warehouse.create(PARTITIONED_TABLE)
    with pytest.raises(ValueError, match="lack the columns"), warehouse.change() as txn:
        txn.append(UNPARTITIONED_TABLE, spark.range(1).toDF("other"))


def test_deletes_are_merged_on_read_until_partition_is_rewritten(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            PARTITIONED_TABLE,
            make_yearly_df(spark, (2020, 1, 1), (2021, 2, None), (2021, 3, 1)),
        )
    files_before = set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    with warehouse.change() as txn:
        removed_df = make_yearly_df(spark, (2020, 1, 1), (2021, 2, None))
        added_df = make_yearly_df(spark, (2021, 2, 5))
        partitions.replace_rows(txn, PARTITIONED_TABLE, removed_df, added_df)
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [(2021, 2, 5), (2021, 3, 1)]
    assert files_before < set(warehouse.read(PARTITIONED_TABLE).inputFiles())

    with warehouse.change() as txn:
        txn.replace(
            PARTITIONED_TABLE, make_yearly_df(spark, (2020, 1, 1)), partitions=[2020]
        )
    warehouse.compact(PARTITIONED_TABLE.name)
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [
        (2020, 1, 1),
        (2021, 2, 5),
        (2021, 3, 1),
    ]
    assert len(
        warehouse.read(PARTITIONED_TABLE).inputFiles()
    ) == 2 and warehouse.table_names == ["yearly"]


def test_compaction_preserves_rows_and_partitions(spark, warehouse):
    for key in range(3):
        with warehouse.change() as txn:
            txn.append(
                PARTITIONED_TABLE,
                make_yearly_df(spark, (2020, key, 1), (2021, key + 10, 1)),
            )
    rows_before = rows(warehouse.read(PARTITIONED_TABLE))
    warehouse.compact(PARTITIONED_TABLE.name)
    assert (
        rows(warehouse.read(PARTITIONED_TABLE)),
        len(get_partition_files(warehouse, 2020)),
    ) == (rows_before, 1)


def test_totals_that_fall_to_zero_are_removed(spark, warehouse):
    warehouse.create(PARTITIONED_TABLE)
    for deltas in ([(2020, 1, 2), (2021, 2, 1)], [(2020, 1, 3), (2021, 2, -1)]):
        with warehouse.change() as txn:
            partitions.add_to_totals(
                txn, PARTITIONED_TABLE, make_yearly_df(spark, *deltas), count="n"
            )
    assert rows(warehouse.read(PARTITIONED_TABLE)) == [(2020, 1, 5)]


def test_conflict_lookup_reads_full_partition_only_above_key_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_SIFTED_KEYS", 2)
    stored_rows = [(2019, 1, 0), (2020, 2, 0), (2020, 3, 0), (2021, 4, 0), (2021, 5, 0)]
    incoming_df = make_yearly_df(
        spark, (2020, 3, 0), (2021, 4, 0), (2021, 6, 0), (2021, 7, 0)
    )
    with warehouse.change() as txn:
        txn.append(PARTITIONED_TABLE, make_yearly_df(spark, *stored_rows))
        assert (
            rows(
                partitions.read_conflict_candidates(txn, PARTITIONED_TABLE, incoming_df)
            )
            == stored_rows[2:]
        )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        for folder in scoped_folders
    )
    assert rows(unscoped_df) == [(0,), (1,)]


def test_warehouse_supports_remote_file_system(spark, remote_path):
    location = f"{remote_path}/warehouse"
    with Warehouse(spark, location).change() as txn:
        txn.append(PARTITIONED_TABLE, make_yearly_df(spark, (2020, 1, 1), (2021, 2, 1)))
    assert rows(Warehouse(spark, location).read(PARTITIONED_TABLE, [2021])) == [
        (2021, 2, 1)
    ]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
