from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankloom.jobs.compaction import compact
from bankloom.schema.tables import Clustering, Table
from bankloom.sources.warehouse import Warehouse
from tests.support.frames import collect_sorted_tuples

BY_ID = Clustering(("id",), is_gathered=True)
PARENTS = Table(
    "parents", {"id": "BIGINT", "version": "INT"}, key=("id",), clustering=BY_ID
)
CHILDREN = Table("children", {"id": "BIGINT", "version": "INT"}, clustering=BY_ID)


def make_versioned_rows(spark, first_id, last_id, version):
    return spark.range(first_id, last_id + 1, numPartitions=1).selectExpr(
        "id", f"{version} AS version"
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(PARENTS)
    assert df.isEmpty() and df.dtypes == [("id", "bigint"), ("version", "int")]


def test_writes_are_not_visible_until_commit(spark, warehouse):
    run = warehouse.begin()
    run.append(PARENTS, make_versioned_rows(spark, 1, 1, 1))
    run.write()
    assert warehouse.read(PARENTS).isEmpty() and len(warehouse.unused_paths()) == 1
    run.commit()
    assert (
        collect_sorted_tuples(warehouse.read(PARENTS)) == [(1, 1)]
        and not warehouse.unused_paths()
    )


def test_failed_write_rolls_back_entire_run(spark, warehouse):
    with pytest.raises(Exception, match="broken on purpose"), warehouse.run() as run:
        run.append(PARENTS, make_versioned_rows(spark, 1, 1, 1))
        run.append(
            CHILDREN,
            make_versioned_rows(spark, 1, 1, "raise_error('broken on purpose')"),
        )
    assert warehouse.tables() == {}


def test_second_concurrent_writer_fails_to_commit(spark, warehouse):
    first_run = warehouse.begin()
    second_run = warehouse.begin()
    first_run.append(PARENTS, make_versioned_rows(spark, 1, 1, 1))
    second_run.append(PARENTS, make_versioned_rows(spark, 2, 2, 1))
    first_run.commit()
    with pytest.raises(FileExistsError):
        second_run.commit()
    assert collect_sorted_tuples(warehouse.read(PARENTS)) == [(1, 1)]


def test_upserts_replace_parent_and_child_rows(spark, warehouse):
    expected_parents, expected_children = {}, {}
    for version, (first_id, last_id) in enumerate(
        [(1, 6), (3, 8), (2, 4), (4, 5), (8, 9)]
    ):
        with warehouse.run() as run:
            run.upsert(PARENTS, make_versioned_rows(spark, first_id, last_id, version))
            run.remove(
                CHILDREN,
                make_versioned_rows(spark, first_id, last_id, version).select("id"),
            )
            run.append(
                CHILDREN, make_versioned_rows(spark, first_id + 1, last_id, version)
            )
        expected_parents |= dict.fromkeys(range(first_id, last_id + 1), version)
        expected_children |= dict.fromkeys(range(first_id, last_id + 1), version)
        del expected_children[first_id]
        assert collect_sorted_tuples(warehouse.read(PARENTS)) == sorted(
            expected_parents.items()
        )
        assert collect_sorted_tuples(warehouse.read(CHILDREN)) == sorted(
            expected_children.items()
        )


def test_upsert_sees_earlier_upserts_in_same_run(spark, warehouse):
    with warehouse.run() as run:
        for version in range(3):
            run.upsert(PARENTS, make_versioned_rows(spark, version, 2, version))
    assert collect_sorted_tuples(warehouse.read(PARENTS)) == [(0, 0), (1, 1), (2, 2)]


def test_single_row_upsert_rewrites_only_affected_file(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a 100% root"), rows_per_file=50)
    with warehouse.run() as run:
        run.upsert(PARENTS, make_versioned_rows(spark, 0, 999, 0).orderBy(F.hash("id")))
    files_before = set(tmp_path.rglob("*.parquet"))
    with warehouse.run() as run:
        run.upsert(PARENTS, make_versioned_rows(spark, 7, 7, 20))

    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert sorted(
        n for path in new_files for n in pq.read_table(path)["id"].to_pylist()
    ) == list(range(50))
    assert [Path(path) in files_before for path in warehouse.unused_paths()] == [True]
    assert collect_sorted_tuples(
        warehouse.read(PARENTS).groupBy("version").count()
    ) == [(0, 999), (20, 1)]


def test_compaction_merges_small_files_and_skips_full_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=100)
    for version, n_rows in enumerate([200, 1, 1, 1]):
        with warehouse.run() as run:
            run.append(CHILDREN, make_versioned_rows(spark, 1, n_rows, version))
    full_files = warehouse.manifest().files["children"][:2]
    assert (
        compact(warehouse, min_files=4) == []
        and compact(warehouse) == ["children"]
        and compact(warehouse) == []
    )
    assert (
        warehouse.manifest().files["children"][:-1] == full_files
        and warehouse.read(CHILDREN).count() == 203
    )


def test_compaction_preserves_rows_and_earlier_snapshots(spark, warehouse):
    for version in range(3):
        with warehouse.run() as run:
            run.append(CHILDREN, make_versioned_rows(spark, 1, 1, version))
    snapshot_df = warehouse.read(CHILDREN)
    assert compact(warehouse) == ["children"]
    assert (
        collect_sorted_tuples(warehouse.read(CHILDREN))
        == collect_sorted_tuples(snapshot_df)
        == [(1, 0), (1, 1), (1, 2)]
    )
    assert len(warehouse.unused_paths()) == 3


def test_unused_paths_excludes_unrelated_folders_under_root(warehouse):
    Path(warehouse.root, "landing", "2025-01-01").mkdir(parents=True)
    assert warehouse.unused_paths() == []


def test_drop_and_create(spark, warehouse):
    with warehouse.run() as run:
        run.append(PARENTS, make_versioned_rows(spark, 1, 2, 1))
        run.append(CHILDREN, make_versioned_rows(spark, 1, 2, 1))
    with warehouse.run() as run:
        run.drop(CHILDREN)
        run.drop(PARENTS)
        run.create(PARENTS)
    assert list(warehouse.tables()) == ["parents"] and warehouse.read(PARENTS).isEmpty()
