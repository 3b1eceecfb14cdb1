"""Plain Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a small commit file lists the directories that make up each
table. Readers see only what the latest commit lists, so partial writes from a failed job are never
visible. Files are never overwritten or deleted.

    <root>/_commits/0000000002.json
    <root>/requests/write=v2-5f3a9c01d2e4/date=2024-01-30/part-....parquet
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgelog.schema import column_names, parse_column_types
from edgelog.storage.files import Folder


@dataclass(frozen=True)
class Table:
    """A table's schema and optional partition column, which must be a date or integer."""

    schema: str
    partition_by: str | None = None


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer commits first. Reopen the tables and retry."""


class TableSet:
    """A snapshot of the tables under one root directory, as of the latest commit when opened."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.tables = tables
        self._root = Folder(spark, root)
        self._in_transaction = False
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Update the snapshot to the latest commit."""
        commit = self._latest_commit()
        self.version = commit.get("version", 0)
        self.properties: dict[str, Any] = commit.get("properties", {})
        self._folders = {name: [] for name in self.tables} | commit.get("folders", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and property changes atomically as the next version.

        Changes are visible to this instance immediately and to other readers after the commit.
        Nested transactions join the outer one.
        """
        if self._in_transaction:
            yield
            return
        previous_state = self.version, self.properties, self._folders
        self.properties, self._folders = copy.deepcopy(self.properties), dict(
            self._folders
        )
        self._in_transaction = True
        self.version += 1
        try:
            yield
            self._commit()
        except BaseException:
            self.version, self.properties, self._folders = previous_state
            raise
        finally:
            self._in_transaction = False

    def _latest_version(self, known_version: int) -> int:
        """Find the latest version by exponential search from ``known_version``.

        Fall back to listing the commit files only if that commit no longer exists.
        """
        latest, step = max(known_version, 1), 1
        if not self._root.exists(_get_commit_path(latest)):
            return max(
                (int(name[:-5]) for name in self._root.names("_commits/*.json")),
                default=0,
            )
        while step:
            found = self._root.exists(_get_commit_path(latest + step))
            latest, step = (latest + step, 2 * step) if found else (latest, step // 2)
        return latest

    def _latest_commit(self) -> dict[str, Any]:
        latest = self._latest_version(self.version)
        return json.loads(self._root.read(_get_commit_path(latest))) if latest else {}

    def _commit(self) -> None:
        commit = {
            "version": self.version,
            "properties": self.properties,
            "folders": self._folders,
        }
        up_to_date = self._latest_version(self.version - 1) == self.version - 1
        if not (
            up_to_date
            and self._root.publish(_get_commit_path(self.version), json.dumps(commit))
        ):
            raise ConcurrentCommitError(
                f"another writer has committed to {self._root.path}"
            )

    def paths(self, name: str) -> list[str]:
        """Return a table's current Parquet directories, for use by external tools."""
        return [f"{self._root.path}/{name}/{folder}" for folder in self._folders[name]]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition values."""
        table, folders = self.tables[name], self._folders[name]
        if partitions is not None:
            folders = self._folders_of(name, partitions)
        if not folders:
            types = parse_column_types(table.schema).items()
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {column}" for column, data_type in types
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        base_path = f"{self._root.path}/{name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*column_names(table.schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Missing columns are read back as null."""
        with self.transaction():
            self._folders[name] = self._folders[name] + self._write(name, df)

    def replace(
        self, name: str, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite a table, or only the given partitions, with ``df``."""
        with self.transaction():
            retained = []
            if partitions is not None:
                replaced = set(self._folders_of(name, partitions))
                retained = [
                    folder for folder in self._folders[name] if folder not in replaced
                ]
            self._folders[name] = retained + self._write(name, df)

    def compact(self, name: str, spare: Collection = ()) -> None:
        """Compact each partition, or an unpartitioned table, that spans multiple writes.

        Partitions in ``spare`` are skipped. Use it for those still receiving writes.
        """
        column = self.tables[name].partition_by
        writes = self.writes_per_partition(name)
        if column is None:
            if writes.total() > 1:
                df = self.read(name)
                self.replace(name, df.hint("rebalance", df.columns[0]))
        elif fragmented := {value for value in writes if writes[value] > 1} - set(
            map(str, spare)
        ):
            self.replace(
                name, self.read(name, fragmented).hint("rebalance", column), fragmented
            )

    def writes_per_partition(self, name: str) -> Counter[str]:
        """Count the writes that make up each partition, keyed by its value as a string."""
        return Counter(_parse_partition_value(folder) for folder in self._folders[name])

    def unused_paths(self) -> list[str]:
        """Return old commit files and the directories orphaned by overwrites or failed writes.

        They can be deleted, in the order returned, once no writer or reader uses them.
        """
        commits = sorted(self._root.names("_commits/*.json"))
        unused = [f"_commits/{commit}" for commit in commits[:-1]]
        for name, folders in self._latest_commit().get("folders", {}).items():
            referenced = set(folders)
            for write_dir in self._root.names(f"{name}/write=*"):
                orphaned = [
                    leaf
                    for leaf in self._leaves(name, write_dir)
                    if leaf not in referenced
                ]
                unused += [f"{name}/{leaf}" for leaf in orphaned]
        return [f"{self._root.path}/{path}" for path in unused]

    def _folders_of(self, name: str, partitions: Collection) -> list[str]:
        values = {str(value) for value in partitions}
        return [
            folder
            for folder in self._folders[name]
            if _parse_partition_value(folder) in values
        ]

    def _write(self, name: str, df: DataFrame) -> list[str]:
        table = self.tables[name]
        write_dir = f"write=v{self.version}-{uuid.uuid4().hex[:12]}"
        input_columns = set(df.columns)
        df = df.selectExpr(
            *(c for c in column_names(table.schema) if c in input_columns)
        )
        df.write.parquet(
            f"{self._root.path}/{name}/{write_dir}", partitionBy=table.partition_by
        )
        return self._leaves(name, write_dir)

    def _leaves(self, name: str, write_dir: str) -> list[str]:
        column = self.tables[name].partition_by
        if column is None:
            return [write_dir]
        return [
            f"{write_dir}/{leaf}"
            for leaf in self._root.names(f"{name}/{write_dir}/{column}=*")
        ]


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
