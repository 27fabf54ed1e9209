"""Partitioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redeemcast.sources.files import Folder

MAX_RETAINED_COMMITS = 10
_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1

    @property
    def writes(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders.values()}


class StoredTable:
    """A copy-on-write table that replaces partitions without overwriting files.

    Each write goes to a new directory and becomes visible once a small commit file references it.
    A job can therefore read the partitions it replaces, multi-partition updates are atomic, and
    uncommitted data from an interrupted job is never read. Concurrent writers are not supported.

    A long-running job deletes its own writes once none of the last `MAX_RETAINED_COMMITS` commits
    references them. Partition values must be non-null numbers, dates or plain words.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._recent: deque[_Commit] = deque(maxlen=MAX_RETAINED_COMMITS)

    def exists(self) -> bool:
        return self._head().number > 0

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._head().folders)

    def last_batch_id(self) -> int:
        """Return the most recently committed `batch_id`, or -1 if there is none."""
        return self._head().batch_id

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the latest commit."""
        head = self._head()
        if head.schema is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        selected = (
            head.folders.keys() if partitions is None else set(map(str, partitions))
        )
        paths = [
            self._folder.path_of(head.folders[value])
            for value in selected & head.folders.keys()
        ]
        schema = StructType.fromJson(head.schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*sorted(paths)).selectExpr(*schema.names)

    def replace_all(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the entire table with `df`."""
        self._commit(self._head(), df, {}, batch_id)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[object] = (), batch_id: int | None = None
    ) -> None:
        """Replace the partitions present in `df`, and drop any others listed in `emptied`."""
        head = self._head()
        dropped = set(map(str, emptied))
        retained = {
            value: folder
            for value, folder in head.folders.items()
            if value not in dropped
        }
        self._commit(head, df, retained, batch_id)

    def superseded_folders(self) -> list[str]:
        """List write directories unreferenced by the latest commit, for a retention job to delete.

        Call only when no job is writing, since in-progress writes are also unreferenced.
        """
        active_dirs = self._head().writes
        write_dirs = (
            name
            for name in self._folder.names_in(".")
            if name.startswith(f"{_WRITE_ID_COLUMN}=")
        )
        return [
            self._folder.path_of(name) for name in write_dirs if name not in active_dirs
        ]

    def _head(self) -> _Commit:
        """Find the latest commit by exponential search.

        Commit numbers are contiguous, so there is no need to list all commit files.
        """

        def is_missing(commit_number: int) -> bool:
            return not self._folder.has(_get_commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Commit()
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return _Commit(**json.loads(self._folder.read_text(_get_commit_path(latest))))

    def _commit(
        self,
        head: _Commit,
        df: DataFrame,
        retained: dict[str, str],
        batch_id: int | None = None,
    ) -> None:
        commit = _Commit(
            number=head.number + 1,
            schema=df.schema.jsonValue(),
            folders=retained | self._write(df),
            batch_id=head.batch_id if batch_id is None else batch_id,
        )
        self._folder.publish_text(
            _get_commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._recent.append(commit)
        self._folder.remove_own_subfolders(
            keep=set().union(*(c.writes for c in self._recent))
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = self._folder.make_subfolder(f"{_WRITE_ID_COLUMN}=w")
        df.write.parquet(self._folder.path_of(write_dir), "append", self._partition_by)
        if self._partition_by is None:
            return {"": write_dir}
        return {
            name.split("=")[1]: f"{write_dir}/{name}"
            for name in self._folder.names_in(write_dir)
        }


def _get_commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:010d}.json"
