"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a job that fails
midway leaves nothing to read. Here every write goes to a new part directory and becomes visible
only when a small commit file references it. Nothing is ever deleted: parts that the latest commit
does not reference are left to the owner's retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.storage.files import FileSystem, join_path, unique_name

MAX_PARTS = 16

# Compaction rewrites a part once the newer parts add up to this fraction of its size.
REWRITE_FRACTION = 0.25


class CommitLog:
    """JSON commit records under `_commits`, versioned from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystem(spark, path)
        self._folder = join_path(path, "_commits")

    def latest(self) -> dict[str, Any] | None:
        version = self._last_number()
        return (
            json.loads(self._files.read_text(self._file(version))) if version else None
        )

    def commit(self, record: dict[str, Any]) -> None:
        self._files.create_text(self._file(self._last_number() + 1), json.dumps(record))

    def _file(self, version: int) -> str:
        return join_path(self._folder, f"{version:010d}.json")

    def _last_number(self) -> int:
        """Binary search for the latest version, as listing a long-running stream's log is slow."""

        def is_unused(version: int) -> bool:
            return not self._files.exists(self._file(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


class Table:
    """A table backed by a commit log. `file_format` and `partition_by` apply only to writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._files = FileSystem(spark, self.path)
        self._log = CommitLog(spark, self.path)

    def exists(self) -> bool:
        return self._log.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return (self._log.latest() or {}).get("notes", {})

    def parts(self) -> list[str]:
        """Return the names of the current part directories, oldest first."""
        return (self._log.latest() or {}).get("parts", [])

    def folders(self) -> list[str]:
        """Return the full paths of the current parts, for `spark.read` or any other tool."""
        return [join_path(self.path, part) for part in self.parts()]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given parts."""
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        paths = [
            join_path(self.path, part)
            for part in (commit["parts"] if parts is None else parts)
        ]
        schema = StructType.fromJson(commit["schema"])
        # An empty table has no partition directories, so Spark cannot discover partition columns.
        if commit["partitioned"] and not self._files.any_match(
            join_path(paths[0], "*=*")
        ):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(paths, commit["format"], schema)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically overwrite the table with `rows`, which may be derived from this table."""
        self._write(rows, [], notes)

    @contextmanager
    def sifted(
        self, rows: DataFrame, reject_col: str, **notes: Any
    ) -> Iterator[DataFrame]:
        """Overwrite with the rows where `reject_col` is null and yield its non-null values.

        Both are written in one pass. The commit happens on exit, so rejects can be saved first.
        """
        part = unique_name("part")
        flagged_df = rows.withColumn("kept", rows[reject_col].isNull())
        flagged_df.write.save(
            join_path(self.path, part), self._file_format, partitionBy="kept"
        )
        valid_part, rejected_part = (
            join_path(part, f"kept={flag}") for flag in ("true", "false")
        )
        for part_dir in (
            join_path(self.path, valid_part),
            join_path(self.path, rejected_part),
        ):
            if not self._files.exists(part_dir):
                self._files.create_folder(part_dir)
        schema = rows.select(reject_col).schema
        yield self.spark.read.load(
            join_path(self.path, rejected_part), self._file_format, schema
        )
        self._commit(rows.drop(reject_col).schema, [valid_part], notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows` to the table as a new part."""
        if self._partition_by:
            raise ValueError("a partitioned table can only be replaced")
        self._write(rows, self.parts(), notes)

    def compact(
        self,
        max_parts: int = MAX_PARTS,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge parts into one if there are more than `max_parts`, applying `merge_fn` if given.

        Old parts are skipped while each is much larger than all newer parts combined, so that
        small incremental changes do not repeatedly rewrite a large table.
        """
        parts = self.parts()
        if len(parts) <= max_parts:
            return
        sizes = [self._files.size(part_dir) for part_dir in self.folders()]
        n_kept = 0
        while (
            n_kept < max_parts - 1
            and sum(sizes[n_kept + 1 :]) < REWRITE_FRACTION * sizes[n_kept]
        ):
            n_kept += 1
        df = self.read(parts[n_kept:])
        self._write(merge_fn(df) if merge_fn else df, parts[:n_kept], self.notes())

    def _write(
        self, rows: DataFrame, retained_parts: list[str], notes: dict[str, Any]
    ) -> None:
        part = unique_name("part")
        rows.write.save(
            join_path(self.path, part),
            self._file_format,
            partitionBy=self._partition_by or None,
        )
        self._commit(rows.schema, [*retained_parts, part], notes)

    def _commit(
        self, schema: StructType, parts: list[str], notes: dict[str, Any]
    ) -> None:
        self._log.commit(
            {
                "format": self._file_format,
                "partitioned": bool(self._partition_by),
                "schema": schema.jsonValue(),
                "parts": parts,
                "notes": notes,
            }
        )


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current part directories if `path` is a `Table`, otherwise the path itself."""
    table = Table(spark, path)
    if table.notes().get("holds_versions"):
        raise ValueError(
            f"{path} also holds superseded rows; export its current ones first"
        )
    return table.folders() or [str(path)]
