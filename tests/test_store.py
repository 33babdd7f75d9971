"""Reading with declared schemas, the catalog store, versioned saves and snapshot validation."""

import os

import pytest
from pyspark.sql import functions as F

from inventory_builder import inventory, write_tables
from stowage import schema as S
from stowage.sources import catalog
from stowage.sources.tables import SchemaMismatch, read_inventory, read_table, table_path


def test_read_fails_on_type_change(spark, scratch):
    bad = spark.createDataFrame([(1, "x", "10")], "photo_id bigint, description string, disk_size_needed string")
    bad.write.parquet(os.path.join(scratch, "photo"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, S.PHOTO)


def test_tables_are_found_as_files_and_folders(spark, scratch):
    for name in ("photo", "disk.parquet"):
        spark.range(1).write.parquet(os.path.join(scratch, name))
    for root in (scratch, f"file://{scratch}"):
        assert table_path(root, "photo") == f"{root}/photo"
        assert table_path(root, "disk") == f"{root}/disk.parquet"


def test_read_fails_on_extra_column(spark, scratch):
    extra = spark.createDataFrame([(1, 2, 3)], "ram_id bigint, disk_id bigint, spare int")
    extra.write.parquet(os.path.join(scratch, "ram_on_disk"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, S.RAM_ON_DISK)


def test_read_prunes_columns(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), S.DISK).select("disk_id").where("disk_id > 5")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<disk_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(disk_id), GreaterThan(disk_id,5)]" in plan


@pytest.fixture()
def store(spark, data_dir, scratch):
    name = "store_" + os.path.basename(scratch).replace("-", "_")
    catalog.import_tables(spark, os.path.join(data_dir, "sf0.001"), name, os.path.join(scratch, "store"))
    return name


def test_clear_keeps_tables(spark, store, data_dir):
    src = read_inventory(spark, os.path.join(data_dir, "sf0.001"))
    got = {r.table_name: (r.n_removed, r.n_rows) for r in catalog.clear_tables(spark, store).collect()}
    assert got == {n: (df.count(), 0) for n, df in src.items()}
    assert spark.table(f"{store}.photo").schema.fieldNames() == S.PHOTO_SCHEMA.fieldNames()
    again = {r.table_name: r.n_removed for r in catalog.clear_tables(spark, store).collect()}
    assert set(again.values()) == {0}


def test_drop_twice(spark, store):
    first = {r.table_name: r.existed for r in catalog.drop_tables(spark, store).collect()}
    assert all(first.values()) and len(first) == 5
    assert not spark.catalog.tableExists(f"{store}.placed_photos")
    second = {r.table_name: r.existed for r in catalog.drop_tables(spark, store).collect()}
    assert not any(second.values())


def test_save_version_publishes_whole(spark, scratch):
    inv = inventory(spark, photo=[(1, "a", 1)], disk=[(1, "b", 1, 1, 1)])
    root = os.path.join(scratch, "versions")
    first = catalog.save_version(spark, inv, root)
    assert catalog.current_version(spark, root) == first
    # A save that stopped after one table: its folder exists without the marker.
    stopped = os.path.join(root, "v=2")
    inv.photo.write.parquet(os.path.join(stopped, S.PHOTO))
    assert catalog.current_version(spark, root) == first
    bigger = inventory(spark, photo=[(1, "a", 1), (2, "c", 2)], disk=[(1, "b", 1, 1, 1)])
    completed = catalog.save_version(spark, bigger, root)
    assert completed == stopped and catalog.current_version(spark, root) == stopped
    counts = {r.table_name: r.n_rows for r in catalog.version_counts(spark, completed).collect()}
    assert counts[S.PHOTO] == 2


def test_written_tables_read_back(spark, scratch):
    inv = inventory(spark, photo=[(1, "a", 1)])
    write_tables(inv, scratch)
    assert read_inventory(spark, scratch).photo.where(F.col("photo_id") == 1).count() == 1
