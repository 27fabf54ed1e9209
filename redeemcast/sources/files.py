"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from redeemcast.session import get_checkpoint_dir


class Folder:
    """A directory on any Hadoop-compatible file system.

    It never overwrites files, and deletes only subdirectories created by the same instance.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate(".").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        return list(self.sizes_in(name))

    def sizes_in(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry in a subdirectory."""
        statuses = self._files.listStatus(self._locate(name)) if self.has(name) else ()
        sizes = ((status.getPath().getName(), status.getLen()) for status in statuses)
        return {
            entry: size
            for entry, size in sorted(sizes)
            if not entry.startswith(("_", "."))
        }

    def all_files(self) -> dict[str, int]:
        """Recursively list file sizes in bytes, keyed by the URI that Spark uses for each file.

        Hidden files are included. The path may also be a single file or a glob pattern.
        """
        sizes = {}
        for match in self._files.globStatus(self._locate(".")) or ():
            file_iterator = self._files.listFiles(match.getPath(), True)
            while file_iterator.hasNext():
                status = file_iterator.next()
                uri = self._hadoop_path(status.getPath().toString()).toUri()
                sizes[uri.toString()] = status.getLen()
        return sizes

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        staging_path = self._hadoop_path(
            self._locate(name).getParent(), _unique_name("_draft-")
        )
        with closing(self._files.create(staging_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self._rename(staging_path, name)

    def make_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = _unique_name(prefix)
        self._files.mkdirs(self._locate(name))
        self._made.add(name)
        return name

    def remove_own_subfolders(self, keep: Collection[str] = ()) -> None:
        """Delete the subdirectories created by `make_subfolder`, except those in `keep`."""
        for name in self._made.difference(keep):
            self.remove_own_subfolder(name)

    def remove_own_subfolder(self, name: str) -> None:
        """Delete a subdirectory created by `make_subfolder`. Any other name raises `KeyError`."""
        self._made.remove(name)
        self._files.delete(self._locate(name), True)

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged entry to `name`, or raise `FileExistsError` if the target exists."""
        self._rename(self._locate(staged_name), name)

    def _rename(self, source_path, name: str) -> None:
        if self.has(name):
            raise FileExistsError(
                f"{self.path_of(name)} is taken; its draft stays at {source_path}"
            )
        if not self._files.rename(source_path, self._locate(name)):
            raise OSError(f"Could not publish {self.path_of(name)}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))


def check_path_is_free(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the target path already exists."""
    if Folder(spark, path).has("."):
        raise FileExistsError(path)


@contextmanager
def passing_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield the path of a temporary directory under the checkpoint directory, deleted on exit."""
    checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
    try:
        yield checkpoint_folder.path_of(checkpoint_folder.make_subfolder(prefix))
    finally:
        checkpoint_folder.remove_own_subfolders()


def _unique_name(prefix: str) -> str:
    return prefix + uuid.uuid4().hex[:16]
