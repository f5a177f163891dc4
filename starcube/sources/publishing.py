"""Publish multiple Parquet tables in a single atomic commit.

Data is always written to new folders. A commit is a small manifest file that lists each table's
folders, and readers use the latest one::

    <root>/salesfact/_write=<id>/year=2024/month=3/part-....parquet
    <root>/_commits/000000000007.json

An interrupted job leaves only uncommitted folders behind, so it can simply be restarted.
The commit also records the job's progress, which makes reruns safe.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starcube.runtime import stage
from starcube.sources.folders import Folder
from starcube.sources.tables import write_table

_COMMITS = "_commits"
_WRITE, _FILE = "_write", "_file"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the same root since this draft was opened."""


@dataclass(frozen=True)
class _TableManifest:
    """Metadata for one table in a commit.

    Within a partition, rows are sorted by ``cluster_by`` on write. ``remnants`` maps each
    partially superseded folder to the names of its active files.
    """

    schema: dict[str, Any]
    partition_by: list[str]
    cluster_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    remnants: dict[str, list[str]] = field(default_factory=dict)


def _build_partition_path(values: Row, columns: Sequence[str]) -> str:
    """Build the relative Hive-style path that Spark uses for the given partition values."""
    return "/".join(
        f"{column}={_NULL_PARTITION if values[column] is None else values[column]}"
        for column in columns
    )


def _extract_partition_path(folder: str) -> str:
    """Strip the leading ``_write=<id>`` segment from a folder path in the manifest."""
    return folder.partition("/")[2]


class Snapshot:
    """A view of the tables under ``root`` as of the latest commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Folder(spark, root)
        commit = self._root.last_match(f"{_COMMITS}/*.json")
        metadata = (
            json.loads(self._root.read_text(f"{_COMMITS}/{commit}")) if commit else {}
        )
        self.version: int = metadata.get("version", 0)
        self.progress: dict[str, Any] = metadata.get("progress", {})
        self._tables = {
            name: _TableManifest(**entry)
            for name, entry in metadata.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to its base path."""
        if name not in self:
            raise LookupError(f"no table {name!r} is published in {self._root.uri}")
        return self._tables[name].folders

    def table(self, name: str) -> DataFrame:
        """Read a table. Filters on its partition columns enable partition pruning."""
        return self._read(name, self.folders(name))

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the table partitions whose partition values appear in ``keys``."""
        return self._read(name, self._folders_of_partitions(name, keys))

    def written_since(self, name: str, base_snapshot: Snapshot) -> DataFrame:
        """Read the rows of a table that were added or rewritten since ``base_snapshot``."""
        existing = set(base_snapshot.folders(name) if name in base_snapshot else ())
        return self._read(
            name, [folder for folder in self.folders(name) if folder not in existing]
        )

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted write folders that this version does not reference.

        They are safe to delete once no job is writing and no reader holds an older version.
        """
        referenced = {
            (name, folder.split("/")[0])
            for name in self
            for folder in self.folders(name)
        }
        return [
            f"{self._root.uri}/{name}/{write_folder}"
            for name in self._root.children()
            for write_folder in self._root.children(name)
            if write_folder.startswith(f"{_WRITE}=")
            and (name, write_folder) not in referenced
        ]

    def _folders_of_partitions(self, name: str, keys: DataFrame) -> list[str]:
        """Return the folders of the partitions that appear in ``keys``.

        Collects one row per partition. Returns all folders if ``keys`` lacks a partition column.
        """
        folders = self.folders(name)
        partition_by = self._tables[name].partition_by
        if not (folders and partition_by and set(partition_by) <= set(keys.columns)):
            return folders
        partitions = keys.select(*partition_by).distinct().collect()
        partition_paths = {
            _build_partition_path(values, partition_by) for values in partitions
        }
        return [
            folder
            for folder in folders
            if _extract_partition_path(folder) in partition_paths
        ]

    def _paths(self, name: str, folders: Iterable[str]) -> list[str]:
        """Return each folder's path, or its active file paths if it is partially superseded."""
        active_files = self._tables[name].remnants
        return [
            f"{folder}/{file}"
            for folder in folders
            for file in active_files.get(folder, [""])
        ]

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given paths, including each row's write ID and source file name."""
        schema = StructType.fromJson(self._tables[name].schema).add(_WRITE, "string")
        if not paths:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        base_path = f"{self._root.uri}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
        return df.select(*schema.names, F.col("_metadata.file_name").alias(_FILE))

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        return self._scan(name, self._paths(name, folders)).drop(_WRITE, _FILE)


class Draft(Snapshot):
    """The next version of the tables under ``root``, invisible to other readers until ``commit``.

    Different tables of a draft may be written from different threads.
    """

    def clear(self) -> None:
        """Reset the draft, discarding all tables and recorded progress."""
        self._tables = {}
        self.progress = {}

    def declare(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table unless it exists. Partition columns must be whole numbers."""
        if not all(
            isinstance(schema[column].dataType, IntegralType) for column in partition_by
        ):
            raise ValueError(f"partition columns {partition_by} must be whole numbers")
        manifest = _TableManifest(
            schema.jsonValue(), list(partition_by), list(cluster_by)
        )
        self._tables.setdefault(name, manifest)

    def replace(self, name: str, df: DataFrame, *layout: Sequence[str]) -> None:
        """Overwrite a table with ``df``. ``layout`` is passed to ``declare``."""
        self._tables.pop(name, None)
        self.append(name, df, *layout)

    def append(
        self, name: str, df: DataFrame, *layout: Sequence[str], rebalance: bool = True
    ) -> DataFrame:
        """Cast ``df`` to the table's schema, append it and return the written rows.

        A new table uses the schema of ``df``, with ``layout`` passed to ``declare``. Disable
        ``rebalance`` to skip the rebalancing shuffle when the rows span only a few partitions.
        """
        self.declare(name, df.schema, *layout)
        manifest = self._tables[name]
        typed_df = df.selectExpr(
            *(
                f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in StructType.fromJson(manifest.schema)
            )
        )
        if manifest.cluster_by:
            sort_cols = [*manifest.partition_by, *manifest.cluster_by]
            typed_df = typed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        elif manifest.partition_by and rebalance:
            typed_df = typed_df.hint("rebalance", *manifest.partition_by)
        return self._write(name, typed_df)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` without a shuffle and add the new folders to the table's manifest."""
        manifest, new_folders = self._tables[name], [f"{_WRITE}={uuid.uuid4().hex}"]
        folder = f"{self._root.uri}/{name}/{new_folders[0]}"
        df = write_table(df, folder, manifest.partition_by, rebalance=False)
        for column in manifest.partition_by:
            new_folders = [
                f"{parent}/{child}"
                for parent in new_folders
                for child in self._root.children(f"{name}/{parent}")
                if child.startswith(f"{column}=")
            ]
        self._tables[name] = replace(manifest, folders=manifest.folders + new_folders)
        return df

    def consolidate(self, name: str) -> None:
        """Compact each partition that spans multiple writes into a single folder."""
        manifest = self._tables[name]
        counts = Counter(_extract_partition_path(folder) for folder in manifest.folders)
        fragmented = {
            folder
            for folder in manifest.folders
            if counts[_extract_partition_path(folder)] > 1
        }
        if fragmented:
            df = self._unlist(name, fragmented)
            self.append(name, df if manifest.partition_by else df.hint("rebalance"))

    def _unlist(self, name: str, folders: Collection[str]) -> DataFrame:
        manifest = self._tables[name]
        df = self._read(name, folders)
        self._relist(name, manifest.remnants | dict.fromkeys(folders, []))
        return df

    def _relist(self, name: str, active_files: dict[str, list[str]]) -> None:
        manifest = self._tables[name]
        self._tables[name] = replace(
            manifest,
            folders=[
                folder for folder in manifest.folders if active_files.get(folder) != []
            ],
            remnants={folder: files for folder, files in active_files.items() if files},
        )

    def take_out(self, name: str, partitions: DataFrame) -> DataFrame:
        """Drop the given partitions from the manifest and return their rows for rewriting."""
        return self._unlist(name, self._folders_of_partitions(name, partitions))

    def remove(
        self, name: str, keys: DataFrame, within: DataFrame | None = None
    ) -> DataFrame:
        """Delete and return the rows that match any non-null key in ``keys``.

        Only files containing a match are rewritten. Their remaining rows are copied without a
        shuffle, provided the deleted keys are small enough to broadcast. Partition and cluster
        columns in ``keys`` prune the scan. To avoid reading ``keys`` for pruning, pass a smaller
        DataFrame as ``within``; it must cover all of the keys' values in those columns.
        """
        manifest = self._tables[name]
        pruning_df = keys if within is None else within
        paths = self._paths(name, self._folders_of_partitions(name, pruning_df))
        target_df = self._scan(name, paths)
        if not paths:
            return target_df.drop(_WRITE)
        for column in set(manifest.cluster_by[:1]) & set(pruning_df.columns):
            # Collect bounds as strings so that even ancient dates round-trip through Python.
            min_max = pruning_df.selectExpr(
                f"string(min({column}))", f"string(max({column}))"
            ).first()
            bounds = (
                F.lit(value).cast(pruning_df.schema[column].dataType)
                for value in min_max
            )
            target_df = target_df.where(F.col(column).between(*bounds))
        matched_df = stage(target_df.join(keys, keys.columns, "left_semi"))

        path_cols = [_WRITE, *manifest.partition_by]
        touched = defaultdict(set)
        for row in matched_df.select(*path_cols, _FILE).distinct().collect():
            touched[_build_partition_path(row, path_cols)].add(row[_FILE])
        if touched:
            untouched = {
                f: sorted(self._files(name, f) - files) for f, files in touched.items()
            }
            self._relist(name, manifest.remnants | untouched)
            touched_df = self._scan(
                name, [f"{f}/{file}" for f in touched for file in touched[f]]
            )
            unmatched_df = touched_df.join(matched_df, keys.columns, "left_anti")
            self._write(
                name, unmatched_df.select(*StructType.fromJson(manifest.schema).names)
            )
        return matched_df.drop(_WRITE, _FILE)

    def _files(self, name: str, folder: str) -> set[str]:
        files = self._tables[name].remnants.get(folder) or self._root.children(
            f"{name}/{folder}"
        )
        return {file for file in files if file.endswith(".parquet")}

    def exchange(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match any non-null key in ``keys``, then append ``df``."""
        self.declare(name, df.schema)
        self.remove(name, keys)
        self.append(name, df)

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, replacing rows that match on ``key_cols`` and inserting the rest."""
        self.exchange(name, df.select(*key_cols), df)

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        *layout: Sequence[str],
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``df`` into a table, summing non-key columns of rows with the same non-null key.

        Returns the merged rows as written. ``within`` is passed to ``remove``.
        """
        self.declare(name, df.schema, *layout)
        sums = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in key_cols
        ]
        matched_df = self.remove(name, df.select(*key_cols), within)
        return self.append(
            name, matched_df.unionByName(df).groupBy(*key_cols).agg(*sums)
        )

    def commit(self) -> Snapshot:
        """Publish the draft's tables and ``progress`` with a single rename."""
        metadata = {
            "version": self.version + 1,
            "progress": self.progress,
            "tables": {
                name: asdict(manifest) for name, manifest in self._tables.items()
            },
        }
        pending_path = f"{_COMMITS}/{uuid.uuid4().hex}.pending"
        self._root.write_text(pending_path, json.dumps(metadata))
        try:
            self._root.rename(
                pending_path, f"{_COMMITS}/{metadata['version']:012d}.json"
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self._root.uri} changed after version {self.version}; run the job again"
            ) from error
        self.version += 1
        return Snapshot(self.spark, self._root.uri)
