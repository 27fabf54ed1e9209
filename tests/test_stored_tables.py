"""Tests for stored tables and the jobs that maintain them across reruns and failures."""

from __future__ import annotations
from pathlib import Path

import pytest
from redeemcast.session import create_literal_df
from redeemcast.sources.files import Folder
from redeemcast.sources.stored_table import MAX_RETAINED_COMMITS, StoredTable
from redeemcast.sources.tables import read_table
from tests.failures import SimulatedCrash, crash_before_commit


def make_rows(spark, *rows):
    return create_literal_df(spark, rows, "part int, value string")


def read_data_files(table_dir: Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in table_dir.glob("write_id=*/*/*.parquet")
    }


def test_replaces_adds_and_clears_partitions_in_one_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "part")
    table.replace_all(make_rows(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.replace_partitions(make_rows(spark, (2, "new"), (4, "d")), emptied=[3])

    assert sorted(table.read().collect()) == [(1, "a"), (2, "new"), (4, "d")]
    assert table.read([2, 3]).collect() == [(2, "new")]
    assert table.read([]).dtypes == snapshot_df.dtypes
    assert sorted(snapshot_df.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_uncommitted_write_is_invisible_and_listed_as_superseded(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "part")
    table.replace_all(make_rows(spark, (1, "a")))
    assert table.superseded_folders() == []
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        table.replace_partitions(make_rows(spark, (1, "lost")))
    assert table.read().collect() == [(1, "a")]
    (orphaned_dir,) = table.superseded_folders()
    assert spark.read.parquet(orphaned_dir).first().value == "lost"


def test_retention_deletes_only_expired_writes_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "part").replace_all(
        make_rows(spark, (1, "of an earlier run"))
    )
    table = StoredTable(spark, str(tmp_path), "part")
    table.replace_partitions(make_rows(spark, (2, "still in use")))
    for version in range(MAX_RETAINED_COMMITS + 2):
        table.replace_partitions(make_rows(spark, (1, str(version))))
        assert sorted(table.read().collect()) == [
            (1, str(version)),
            (2, "still in use"),
        ]
    values_on_disk = {row.value for row in spark.read.parquet(str(tmp_path)).collect()}
    retained_versions = map(str, range(2, MAX_RETAINED_COMMITS + 2))
    assert values_on_disk == {"of an earlier run", "still in use", *retained_versions}


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"
