"""Tests for catalog and database tables, which must behave consistently."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from ledgerload import filesystem
from ledgerload.errors import UnfinishedRewriteError
from ledgerload.tables.catalog import CatalogTable, CatalogWarehouse
from ledgerload.tables.compaction import compact, compute_file_stats
from tests.comparison import assert_rows_equal
from tests.failures import SimulatedCrash, stopping_after, stopping_while_publishing
from tests.rows import create_df


@pytest.fixture(params=["external", "managed", "database"])
def table(request, spark, warehouse, database):
    if request.param == "managed":
        return CatalogTable(spark, f"{warehouse.prefix}managed.things")
    return (database if request.param == "database" else warehouse).table("rd.things")


def test_new_catalog_discovers_existing_tables_by_location(spark, tmp_path, warehouse):
    root = str(tmp_path / "with space")
    old_warehouse, new_warehouse = (
        CatalogWarehouse(spark, root, f"{warehouse.prefix}{n}") for n in "ab"
    )
    df = create_df(
        spark, "id bigint, day date", (1, date(2024, 1, 1)), (2, date(2024, 1, 2))
    )
    old_warehouse.table("dm.daily").create_if_missing(df.schema, partition_by="day")
    old_warehouse.table("dm.daily").rewrite(df)

    assert_rows_equal(new_warehouse.table("dm.daily").read(), df)
    assert new_warehouse.table("dm.daily").partition_column == "day"
    assert not new_warehouse.table("dm.other").exists()


def test_append_does_not_commit_files_left_by_failed_append(spark, tmp_path, warehouse):
    table = CatalogWarehouse(spark, str(tmp_path), warehouse.prefix).table("rd.things")
    table.append(spark.range(1, 2))
    orphaned_task_dir = (
        tmp_path / "rd/table=things/_temporary/0/task_202401010000000_0001_m_000000"
    )
    spark.range(7, 8).write.parquet(str(orphaned_task_dir))

    table.append(spark.range(2, 3))
    assert_rows_equal(table.read(), [(1,), (2,)])


@pytest.fixture(params=["warehouse", "managed", "located", "partitioned", "orc"])
def any_layout(request, spark, warehouse, tmp_path):
    name = f"{warehouse.prefix}things"
    layout = request.param
    if layout == "orc":
        spark.sql(f"CREATE TABLE {name} (id BIGINT, part INT) USING orc")
    if layout in ("warehouse", "partitioned"):
        table = warehouse.table("rd.things")
    else:
        table = CatalogTable(
            spark, name, str(tmp_path / "own") if layout == "located" else None
        )
    table.create_if_missing(
        "id BIGINT, part INT", "part" if layout == "partitioned" else None
    )
    table.append(create_df(spark, "id bigint, part int", (0, 0)))
    return table


def test_failed_overwrite_preserves_old_rows_or_is_recoverable(spark, any_layout):
    failing_df = spark.range(0, 9, 1, 3).selectExpr("9 div (id - 8) AS id", "1 AS part")
    with pytest.raises((PySparkException, Py4JJavaError)):
        any_layout.overwrite(failing_df)
    assert_rows_equal(any_layout.read(), [(0, 0)])

    with stopping_while_publishing(), pytest.raises(SimulatedCrash):
        any_layout.overwrite(create_df(spark, "id bigint, part int", (1, 1), (2, 2)))
    any_layout.recover()
    assert_rows_equal(any_layout.read(), [(1, 1), (2, 2)])


@pytest.mark.parametrize(("partition_by", "files"), [(None, 1), ("part", 2)])
def test_compaction_recovers_from_crash_without_data_loss(
    spark, warehouse, partition_by, files
):
    table = warehouse.table("rd.things")
    df = spark.range(0, 8, 1, 4).selectExpr("id", "id % 2 AS part")
    table.create_if_missing(df.schema, partition_by)
    for _ in range(2):
        table.append(df)
    crash = (
        stopping_while_publishing()
        if partition_by
        else stopping_after(filesystem, "move_files")
    )
    with crash, pytest.raises(SimulatedCrash):
        compact(table)
    compact(table)

    assert compute_file_stats(table.read()).first().data_files == files
    assert_rows_equal(table.read(), df.union(df))


@pytest.fixture
def by_part(spark, warehouse):
    table = warehouse.table("dm.parts")
    table.create_if_missing("id BIGINT, part INT", partition_by="part")
    table.append(create_df(spark, "id bigint, part int", (10, 1), (20, 2), (30, 3)))
    return table


def test_partition_overwrite_preserves_other_partitions(spark, by_part):
    by_part.overwrite_partitions(
        create_df(spark, "id bigint, part int", (11, 1), (40, 4))
    )
    assert_rows_equal(by_part.read(), [(11, 1), (20, 2), (30, 3), (40, 4)])


def test_rewrite_failure_before_publish_leaves_table_unchanged(by_part):
    with pytest.raises((PySparkException, Py4JJavaError)):
        by_part.rewrite(by_part.read().withColumn("id", expr("1 div (id - 30)")))
    by_part.recover()
    assert_rows_equal(by_part.read(), [(10, 1), (20, 2), (30, 3)])


@pytest.mark.parametrize(("partitions", "left"), [(None, []), (["1", "2"], [(30, 3)])])
def test_rewrite_interrupted_during_publish_is_applied_once(
    spark, by_part, partitions, left
):
    renumbered_df = by_part.read_partitions(["1"]).withColumn("id", col("id") + 1)
    with stopping_while_publishing(), pytest.raises(SimulatedCrash):
        by_part.rewrite(renumbered_df, partitions)

    with pytest.raises(UnfinishedRewriteError):
        by_part.read()
    for row_id in (50, 51):
        by_part.append(create_df(spark, "id bigint, part int", (row_id, 1)))
    assert_rows_equal(by_part.read(), [(11, 1), (50, 1), (51, 1), *left])
