"""Versioned outputs with atomic commits.

Each write goes to a new numbered directory and is committed by creating a marker file last. Readers
use the latest committed version, so an interrupted job leaves the previous version current.
Existing versions are never overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.sources import filesystem

_FINISHED = "_FINISHED"
_VERSION_PATTERN = re.compile(r"v([0-9]+)(?:-(.+))?")


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedFolder:
    """A directory of versions ``v00001``, ``v00002-<tag>``, ... Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def publish(self, write_fn: Callable[[str], object], tag: str = "") -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        next_number = 1 + max((version.number for version in self._begun()), default=0)
        path = f"{self.root}/v{next_number:05d}" + (f"-{tag}" if tag else "")
        write_fn(path)
        filesystem.create_file(self.spark, f"{path}/{_FINISHED}")
        return path

    def history(
        self, predicate: Callable[[Version], bool] = lambda _: True
    ) -> Iterator[Version]:
        """Yield the committed versions that match ``predicate``, newest first.

        The predicate runs before the commit marker check, so skipped versions need no extra I/O.
        """
        for version in sorted(self._begun(), reverse=True):
            if predicate(version) and filesystem.exists(
                self.spark, f"{version.path}/{_FINISHED}"
            ):
                yield version

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current_path(self) -> str:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no finished version")
        return version.path

    def _begun(self) -> list[Version]:
        matches = map(
            _VERSION_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.root),
        )
        return [
            Version(int(m[1]), m[2] or "", f"{self.root}/{m[0]}") for m in matches if m
        ]


def write_table(df: DataFrame, root: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``root`` and read it back."""
    spark = df.sparkSession
    path = VersionedFolder(spark, root).publish(
        df.write.partitionBy(*partition_by).parquet
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the latest committed Parquet version under ``root``."""
    return spark.read.schema(schema).parquet(
        VersionedFolder(spark, root).current_path()
    )


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version under ``path``, or else ``path`` itself."""
    version = VersionedFolder(spark, path).current()
    return version.path if version else path


def table_exists(spark: SparkSession, root: str) -> bool:
    return VersionedFolder(spark, root).current() is not None
