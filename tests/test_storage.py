"""Tests for atomic TableSet commits and isolated scratch directory cleanup."""

import os
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from edgelog.storage.files import Folder
from edgelog.storage.scratch import Scratch, get_checkpoint_dir
from edgelog.storage.tableset import ConcurrentCommitError, Table, TableSet
from tests.support import collect_sorted

TABLES = {"plain": Table("id bigint"), "split": Table("id bigint, part int", "part")}


@pytest.fixture
def open_tables(spark, tmp_path):
    return lambda: TableSet(spark, str(tmp_path / "with space"), TABLES)


def create_ids_df(spark, *ids: int):
    return spark.createDataFrame(
        [(row_id, row_id // 10) for row_id in ids], "id bigint, part int"
    )


def test_transaction_commits_writes_atomically(spark, open_tables):
    tables = open_tables()
    with tables.transaction():
        tables.append("plain", create_ids_df(spark, 1))
        tables.append("split", create_ids_df(spark, 2))
        tables.properties["note"] = "é"
        assert collect_sorted(tables.read("plain")) == [(1,)]
        assert open_tables().read("plain").isEmpty()
    reopened = open_tables()
    assert (reopened.version, reopened.properties) == (1, {"note": "é"})
    assert collect_sorted(reopened.read("split")) == [(2, 0)]


def test_failed_transaction_rolls_back(spark, open_tables):
    tables = open_tables()
    tables.append("plain", create_ids_df(spark, 1))
    with pytest.raises(ConnectionError), tables.transaction():
        tables.replace("plain", create_ids_df(spark, 2))
        tables.properties["note"] = "lost"
        raise ConnectionError
    for snapshot in (tables, open_tables()):
        assert (
            snapshot.version,
            snapshot.properties,
            collect_sorted(snapshot.read("plain")),
        ) == (1, {}, [(1,)])
    assert len(tables.unused_paths()) == 1


def test_replace_overwrites_or_clears_only_specified_partitions(spark, open_tables):
    tables = open_tables()
    tables.append("split", create_ids_df(spark, 1, 11, 21))
    old_snapshot = open_tables()
    tables.replace("split", create_ids_df(spark, 12), partitions=[1, 2])
    assert collect_sorted(tables.read("split"), "id") == [(1,), (12,)]
    assert collect_sorted(tables.read("split", [1]), "id") == [(12,)]
    assert collect_sorted(old_snapshot.read("split"), "id") == [(1,), (11,), (21,)]


def test_stale_writer_raises_concurrent_commit_error(spark, open_tables):
    first_writer = open_tables()
    second_writer = open_tables()
    first_writer.append("plain", create_ids_df(spark, 1))
    with pytest.raises(ConcurrentCommitError):
        second_writer.append("plain", create_ids_df(spark, 2))
    assert collect_sorted(open_tables().read("plain")) == [(1,)]


def test_stale_snapshot_does_not_list_current_paths_as_unused(spark, open_tables):
    stale_snapshot = open_tables()
    tables = open_tables()
    tables.append("plain", create_ids_df(spark, 1))
    tables.replace("plain", create_ids_df(spark, 2))
    commit_path, data_path = stale_snapshot.unused_paths()
    assert (
        commit_path.endswith("_commits/0000000001.json")
        and "/plain/write=v1-" in data_path
    )


def test_reopening_loads_latest_commit(open_tables):
    tables = open_tables()
    for number in range(12):
        with tables.transaction():
            tables.properties["number"] = number
    assert open_tables().properties == {"number": 11}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch_df = Scratch(spark).save(spark.range(2))
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        path = urlparse(scratch.path).path
        assert os.path.dirname(path) == urlparse(get_checkpoint_dir(spark)).path
    assert not os.path.exists(path)
    assert other_scratch_df.count() == 2


def test_commit_directory_is_listed_only_after_old_commits_are_deleted(open_tables):
    tables = open_tables()
    with tables.transaction():
        pass
    with patch.object(Folder, "names", side_effect=AssertionError):
        for version in range(2, 20):
            with tables.transaction():
                pass
            assert open_tables().version == version
    for path in tables.unused_paths():
        os.remove(urlparse(path).path)
    assert open_tables().version == 19


def test_current_table_paths_are_readable_as_plain_parquet(spark, open_tables):
    tables = open_tables()
    tables.append("plain", create_ids_df(spark, 1))
    tables.replace("plain", create_ids_df(spark, 2))
    assert collect_sorted(spark.read.parquet(*tables.paths("plain")), "id") == [(2,)]
