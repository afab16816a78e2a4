"""Atomically replace one or more tables, so readers never see a partial write.

Each write goes to a new directory, `release=N/table=NAME/`, and becomes visible when a commit
marker is added to the release. Nothing is overwritten or deleted, so a job can read the release it
replaces, and the last published release remains current if a job fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.folder import Folder
from pricetrail.sources.table import Table

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass
class Release:
    """A numbered directory of tables that are published together.

    `notes` holds the publishing job's progress metadata. `continues` maps each table that was
    appended to onto the earlier releases that contain the rest of its rows.
    """

    root: Folder
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    continues: dict[str, list[int]] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        return self._read_parts(table, self.parts(table))

    def write(
        self,
        table: Table,
        df: DataFrame,
        onto: Release | None = None,
        parts_to_compact: int = 0,
    ) -> DataFrame:
        """Write `df` as the full table, or as an append to the table in the earlier release `onto`.

        An append can compact the latest `parts_to_compact` parts into the new one, to limit the
        number of parts. Returns only the new part, read back from storage.
        """
        if onto:
            parts = onto.parts(table)
            self.continues[table.name] = parts[: len(parts) - parts_to_compact]
            if parts_to_compact:
                df = table.conform(df).union(
                    self._read_parts(table, parts[-parts_to_compact:])
                )
        table.writer(df).parquet(self.path_of(table, self.number), mode="errorifexists")
        return self._read_parts(table, [self.number])

    def publish(self, **notes: Any) -> None:
        """Atomically make this release current and record `notes` as its metadata."""
        self.notes = notes
        marker = json.dumps({"notes": notes, "continues": self.continues})
        self.root.write_text(f"release={self.number}/{_PUBLISHED_MARKER}", marker)

    def parts(self, table: Table) -> list[int]:
        """Return the numbers of the releases that contain the table's rows."""
        return [*self.continues.get(table.name, []), self.number]

    def path_of(self, table: Table, release_number: int) -> str:
        """Return the table's directory in the given release."""
        return f"{self.root.path}/release={release_number}/table={table.name}"

    def _read_parts(self, table: Table, release_numbers: Sequence[int]) -> DataFrame:
        paths = [
            self.path_of(table, release_number) for release_number in release_numbers
        ]
        return table.read(self.root.spark, *paths, basePath=self.root.path)


class ReleaseStore:
    """Manages the releases under a root path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def begin(self) -> Release:
        """Start a release numbered after all existing releases, including unpublished ones."""
        return Release(self.folder, max(self._numbers("release=*"), default=0) + 1)

    def published(self) -> Iterator[Release]:
        """Yield the published releases, newest first."""
        for release_number in sorted(
            self._numbers(f"release=*/{_PUBLISHED_MARKER}"), reverse=True
        ):
            marker = self.folder.read_text(
                f"release={release_number}/{_PUBLISHED_MARKER}"
            )
            yield Release(self.folder, release_number, **json.loads(marker))

    def current(self) -> Release | None:
        return next(self.published(), None)

    def _numbers(self, pattern: str) -> list[int]:
        release_dirs = (path.split("/")[0] for path in self.folder.find(pattern))
        return [int(name.removeprefix("release=")) for name in release_dirs]


class VersionedTable:
    """A single table that is fully replaced by each release.

    Before the first release, reads return `initial`, or an empty DataFrame if it is not set. Use
    `initial` to seed the table from an existing one without copying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.table = table
        self.releases = ReleaseStore(spark, path)
        self._initial = initial

    def read(self) -> DataFrame:
        if release := self.releases.current():
            return release.read(self.table)
        return self.table.empty(self.spark) if self._initial is None else self._initial

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the current release."""
        release = self.releases.current()
        return release.notes if release else {}

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Publish `df` as the table's new version and return it, read back from storage."""
        release = self.releases.begin()
        written_df = release.write(self.table, df)
        release.publish(**notes)
        return written_df
