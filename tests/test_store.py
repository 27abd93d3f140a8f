from pathlib import Path
from types import SimpleNamespace

import pytest

from airside.sources.folders import Folder
from airside.sources.literals import create_literal_df
from airside.sources.mart import Mart
from airside.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
)
from airside.sources.spec import Layout
from airside.sources.store import RETENTION_SETTING, StoredTable
from tests.support import settings, collect_sorted_tuples


def test_reading_missing_table_raises(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    snapshot_df = table.read()

    table.replace(spark.range(5, 6))
    assert collect_sorted_tuples(table.append(spark.range(8, 9))) == [(8,)]

    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_tuples(StoredTable(spark, tmp_path).read()) == [(5,), (8,)]


def test_failed_write_or_validation_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))

    def fail_validation(_):
        raise ValueError("refused")

    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('halfway')) AS id")
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(7), check=fail_validation)
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))

    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_df(*ids: int):
        return create_literal_df(spark, [(n % 3, n) for n in ids], "part int, id int")

    table = StoredTable(spark, tmp_path, Layout(partition_by="part"))
    table.replace(make_df(0, 1, 2, 3))
    untouched_files = table.read([0]).inputFiles()

    table.replace_partitions([1, 2], make_df(4), notes={"batch": 7})

    assert collect_sorted_tuples(table.read()) == [(0, 0), (0, 3), (1, 4)]
    assert table.read([0]).inputFiles() == untouched_files
    assert table.read([2]).isEmpty()
    assert table.version().notes == {"batch": 7}
    superseded_df = spark.read.schema("id int").parquet(*table.unused_folders())
    assert collect_sorted_tuples(superseded_df, "id") == [(1,), (2,)]


def test_writer_cleans_up_only_its_own_files(spark, tmp_path):
    previous_run_df = StoredTable(spark, tmp_path).replace(spark.range(1))
    table = StoredTable(spark, tmp_path)
    with settings(spark, {RETENTION_SETTING: 0}):
        versions = [table.replace(spark.range(n)) for n in (2, 3, 4, 5)]

    assert len(list(tmp_path.glob("write=*"))) == 3
    assert [df.count() for df in (previous_run_df, *versions[-2:])] == [1, 4, 5]
    assert len(table.unused_folders()) == 2


def test_snapshot_stays_readable_after_many_rapid_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    first_df, *_ = (
        table.replace(spark.range(n, n + 1, numPartitions=1)) for n in range(25)
    )
    assert collect_sorted_tuples(first_df) == [(0,)]


def test_publishing_existing_version_raises(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_stored_tables_can_be_queried_in_sql(spark, tmp_path):
    mart = Mart(spark, tmp_path)
    mart.table("numbers").replace(spark.range(4))
    mart.rejected("numbers").replace(spark.range(1))

    assert mart.register_views() == ["numbers"]
    assert collect_sorted_tuples(spark.sql("SELECT sum(id) FROM numbers")) == [(6,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_SETTING)).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
