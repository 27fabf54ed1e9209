"""Atomic publishing of named, multi-file outputs.

On file systems with atomic directory renames, an output is published by renaming it. Object stores
rename by copying each file, so an interruption would expose a partial output. There, the files
stay in place and are committed by atomically writing a manifest, `<name>.manifest.json`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from redeemcast.sources.files import Folder

PUBLISH_BY_CONF = "spark.redeemcast.publishBy"
NAME_COLUMN = "output_name"
_ATOMIC_RENAME_SCHEMES = frozenset({"file", "hdfs", "viewfs", "webhdfs"})
_MANIFEST_FILE = ".manifest.json"


class OutputStore:
    """A directory of outputs. Reads both renamed and manifest outputs in either publish mode."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        default_mode = (
            "rename" if self._folder.scheme in _ATOMIC_RENAME_SCHEMES else "manifest"
        )
        self._way = spark.conf.get(PUBLISH_BY_CONF, default_mode)
        if self._way not in ("rename", "manifest"):
            raise ValueError(
                f"{PUBLISH_BY_CONF} is either rename or manifest, not {self._way}."
            )

    def path_of(self, name: str) -> str:
        return self._folder.path_of(name)

    def names(self) -> list[str]:
        return sorted(
            {entry.removesuffix(_MANIFEST_FILE) for entry in self._folder.names_in(".")}
        )

    def has(self, name: str) -> bool:
        return self._folder.has(name) or self._folder.has(name + _MANIFEST_FILE)

    def parts_of(self, name: str) -> list[str]:
        """Return an output's data paths. Raise `OSError` if a file does not match the manifest."""
        if not self._folder.has(name + _MANIFEST_FILE):
            return [self.path_of(name)]
        manifest = json.loads(self._folder.read_text(name + _MANIFEST_FILE))
        data_dir = manifest["folder"]
        expected_sizes = manifest["bytes"]
        if invalid_files := sorted(
            dict(expected_sizes.items() - self._folder.sizes_in(data_dir).items())
        ):
            raise OSError(
                f"Files of {self.path_of(name)} are missing or changed: {invalid_files}"
            )
        return [self.path_of(f"{data_dir}/{file_name}") for file_name in expected_sizes]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a hidden staging directory and publish each `output_name=<name>` in it on exit.

        Staged data is deleted if the write fails, but retained if an output name already exists.
        """
        staging_dir = self._folder.make_subfolder("_parts-")
        try:
            yield self.path_of(staging_dir)
        except Exception:
            self._folder.remove_own_subfolder(staging_dir)
            raise
        staged_partitions = self._folder.names_in(staging_dir)
        for partition in staged_partitions:
            self._publish(
                f"{staging_dir}/{partition}", partition.removeprefix(f"{NAME_COLUMN}=")
            )
        if self._way == "rename" or not staged_partitions:
            self._folder.remove_own_subfolder(staging_dir)

    def _publish(self, staged_dir: str, name: str) -> None:
        if self.has(name):
            raise FileExistsError(
                f"{name} is taken; its draft stays at {self.path_of(staged_dir)}"
            )
        if self._way == "rename":
            self._folder.publish(staged_dir, name)
        else:
            manifest = {
                "folder": staged_dir,
                "bytes": self._folder.sizes_in(staged_dir),
            }
            self._folder.publish_text(
                name + _MANIFEST_FILE, json.dumps(manifest, indent=1)
            )
