"""Versioned tables with snapshot isolation for concurrent readers.

Each version writes to its own folder and is committed once its marker file exists. The marker maps the table's
partitions, such as days, to their folders. A version that overwrites some partitions shares the rest with the
previous version, an interrupted write leaves the current version intact, and files are immutable.

Superseded files are retained for ``RETENTION_SECONDS``, which limits how long a reader may use a snapshot. They are
then deleted, but only by the process that wrote them: files from earlier runs are never cleaned up.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabmeter.sources.files import (
    ManagedFolder,
    child,
    glob_paths,
    read_json,
    write_json,
)
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.tables import create_local_dataframe, write_table

RETENTION_SECONDS = 3600

_MARKER = "_snapshot.json"
_PART = "part"
_WHOLE = "whole"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. ``notes`` holds the metadata committed with its rows."""

    spark: SparkSession
    path: str
    version: int
    schema: StructType
    parts: Mapping[str, str]
    notes: Mapping[str, Any]

    @property
    def rows(self) -> DataFrame:
        """All rows in the snapshot."""
        return self.rows_of(self.parts)

    def rows_of(self, parts: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing or opening the files of any others."""
        folders = [
            child(self.path, self.parts[name]) for name in parts if name in self.parts
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )


def read_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the latest committed snapshot of a table, or None if there is none."""
    for folder in reversed(glob_paths(spark, child(path, "version-*"))):
        if marker := read_json(spark, child(folder, _MARKER)):
            return Snapshot(
                spark,
                path,
                **marker | {"schema": StructType.fromJson(marker["schema"])},
            )
    return None


def write_snapshot(
    rows: DataFrame, path: str, current: Snapshot | None, **notes: Any
) -> Snapshot:
    """Commit the next version as a full overwrite. ``rows`` may be derived from ``current``."""
    folder = _create_version_folder(rows.sparkSession, path, current)
    rows.write.parquet(child(folder.path, _WHOLE))
    return _commit_snapshot(
        rows, path, current, folder, {_WHOLE: child(folder.name, _WHOLE)}, notes
    )


def overwrite_partitions(
    rows: DataFrame,
    part: Column,
    path: str,
    current: Snapshot | None,
    parts_to_clear: Collection[str] = (),
    **notes: Any,
) -> Snapshot:
    """Commit a version that overwrites only the partitions present in ``rows`` or listed in ``parts_to_clear``.

    Partition names may contain only letters, digits, ``-``, ``+`` and ``_``, as in an ISO date.
    """
    folder = _create_version_folder(rows.sparkSession, path, current)
    rows.withColumn(_PART, part.cast("string")).write.mode("append").partitionBy(
        _PART
    ).parquet(folder.path)
    written_parts = (
        entry.rpartition("=")[2]
        for entry in glob_paths(rows.sparkSession, child(folder.path, "*=*"))
    )
    retained_parts = {
        name: part_path
        for name, part_path in (current.parts if current else {}).items()
        if name not in parts_to_clear
    }
    parts = retained_parts | {
        name: child(folder.name, f"{_PART}={name}") for name in written_parts
    }
    return _commit_snapshot(rows, path, current, folder, parts, notes)


def merge_into_partitions(
    changes_df: DataFrame,
    part: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    path: str,
    current: Snapshot | None,
    **notes: Any,
) -> Snapshot:
    """Union the changes with the existing rows of the affected partitions, apply ``merge_fn`` and commit the result."""
    with create_temp_folder(changes_df.sparkSession, "changes") as folder:
        staged_df = write_table(changes_df, child(folder, "rows"), overwrite=False)
        affected_parts = get_partition_names(staged_df, part) if current else []
        combined_df = (
            staged_df.union(current.rows_of(affected_parts).select(staged_df.columns))
            if current
            else staged_df
        )
        return overwrite_partitions(
            rebalance_by_partition(merge_fn(combined_df), part),
            part,
            path,
            current,
            affected_parts,
            **notes,
        )


def get_partition_names(rows: DataFrame, part: Column) -> list[str]:
    """Return the distinct non-null partition values in ``rows`` as sorted strings."""
    return sorted(
        name
        for (name,) in rows.select(part.cast("string")).dropna().distinct().collect()
    )


def rebalance_by_partition(rows: DataFrame, part: Column) -> DataFrame:
    """Rebalance rows so that a small partition becomes one file, while a large one is still written in parallel."""
    return rows.withColumn(_PART, part).hint("rebalance", _PART).drop(_PART)


# Table path -> version folder written by this process -> partition path -> time superseded (None while in use).
_owned_version_folders: dict[str, dict[ManagedFolder, dict[str, float | None]]] = (
    defaultdict(dict)
)


def _create_version_folder(
    spark: SparkSession, path: str, current: Snapshot | None
) -> ManagedFolder:
    return ManagedFolder(
        spark, path, f"version-{current.version + 1 if current else 0:010}"
    )


def _commit_snapshot(
    rows: DataFrame,
    path: str,
    current: Snapshot | None,
    folder: ManagedFolder,
    parts: dict[str, str],
    notes: dict,
) -> Snapshot:
    spark = rows.sparkSession
    schema = rows.schema.toNullable()
    latest = read_snapshot(spark, path)
    if (latest and latest.version) != (current and current.version):
        raise RuntimeError(
            f"Another job has changed {path} meanwhile; a table takes one writer at a time"
        )
    version = current.version + 1 if current else 0
    marker = {
        "version": version,
        "schema": schema.jsonValue(),
        "parts": parts,
        "notes": notes,
    }
    write_json(spark, child(folder.path, _MARKER), marker)

    owned_folders = _owned_version_folders[path]
    owned_folders[folder] = dict.fromkeys(
        part_path for part_path in parts.values() if part_path.startswith(folder.name)
    )
    _expire_old_versions(owned_folders, set(parts.values()), newest=folder)
    return Snapshot(spark, path, version, schema, parts, notes)


def _expire_old_versions(
    owned_folders: dict[ManagedFolder, dict[str, float | None]],
    active_paths: set[str],
    newest: ManagedFolder,
) -> None:
    now = time.monotonic()
    for folder, superseded_at in list(owned_folders.items()):
        for part_path in superseded_at.keys() - active_paths:
            superseded_at[part_path] = superseded_at[part_path] or now
            if now - superseded_at[part_path] >= RETENTION_SECONDS:
                folder.remove(part_path.partition("/")[2])
                del superseded_at[part_path]
        if not superseded_at and folder is not newest:
            folder.remove()
            del owned_folders[folder]
