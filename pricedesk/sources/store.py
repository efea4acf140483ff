"""Atomic commits across one or more Parquet tables.

Each commit writes new data files, then a small versioned manifest listing each table's directories.
Readers use the latest manifest, so a failed write leaves the previous version intact, and a
DataFrame stays pinned to the version it was opened on. A store supports one writer at a time. A
long-running writer deletes its own files once they have been superseded for ``KEPT_VERSIONS``
versions; nothing else is ever overwritten or deleted.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from pricedesk.sources import files

KEPT_VERSIONS = 24

# Spark treats these literally on write but as a glob on read, so it would not find the data again.
_GLOB_CHARACTERS = "*?[]{}"


@dataclass(frozen=True)
class TableSnapshot:
    """Table state after ``changes`` writes. Each partition lists its directories oldest first."""

    schema: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    changes: int = 0

    def listed(self, partitions: Iterable[str] | None = None) -> list[list[str]]:
        """Return the data directories of each given partition, or of all partitions by default."""
        names = self.folders if partitions is None else partitions
        return [self.folders[name] for name in sorted(names) if name in self.folders]


@dataclass
class Manifest:
    """Metadata for one version of a store. ``notes`` holds job state for the next run."""

    version: int = 0
    change_id: str | None = None
    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders(self) -> set[str]:
        """Return the data directories of all tables, relative to the store root."""
        return {
            path
            for table in self.tables.values()
            for dirs in table.listed()
            for path in dirs
        }

    def clear(self) -> None:
        """Clear all tables and notes, so that a transaction starts from an empty store."""
        self.tables.clear()
        self.notes.clear()


class VersionedStore:
    """A directory of tables that are versioned together."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"a table's path may hold none of {_GLOB_CHARACTERS}, got {path}"
            )
        self.spark = spark
        self.path = path
        self.written_here: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        self._open: Manifest | None = None

    def manifest(self) -> Manifest:
        """Return the manifest of the active snapshot or transaction, or else the latest one."""
        if self._open is not None:
            return self._open
        latest_path = files.last_glob_path(self.spark, f"{self.path}/versions/*.json")
        if latest_path is None:
            return Manifest()
        content = json.loads(files.read_text(self.spark, latest_path))
        tables = {
            name: TableSnapshot(**entry)
            for name, entry in content.pop("tables").items()
        }
        return Manifest(tables=tables, **content)

    @contextmanager
    def snapshot(self) -> Iterator[Manifest]:
        """Pin all tables opened inside the block to the same version."""
        outer_manifest, self._open = self._open, self.manifest()
        try:
            yield self._open
        finally:
            self._open = outer_manifest

    @contextmanager
    def transaction(self, change_id: str | None = None) -> Iterator[Manifest]:
        """Atomically commit the block's changes to tables and notes, or discard them on error.

        Reads inside the block see its uncommitted changes. Nested transactions join the outer one.
        """
        is_outermost = self._open is None
        with self.snapshot() as manifest:
            yield manifest
            if is_outermost:
                manifest.version, manifest.change_id = manifest.version + 1, change_id
                self._commit(manifest)

    def _commit(self, manifest: Manifest) -> None:
        manifest_path = f"versions/{manifest.version:010d}.json"
        files.create_text(
            self.spark, f"{self.path}/{manifest_path}", json.dumps(asdict(manifest))
        )
        self._superseded.append(
            self.written_here.difference(manifest.folders(), *self._superseded)
        )
        self.written_here.add(manifest_path)
        if len(self._superseded) > KEPT_VERSIONS:
            self._remove(self._superseded.popleft())

    def _remove(self, own: set[str]) -> None:
        """Delete the given paths written by this instance, and any write directories left empty."""
        self.written_here -= own
        write_dirs = {
            path.rpartition("/")[0] for path in own if not path.startswith("versions/")
        }
        empty_dirs = write_dirs - {
            path.rpartition("/")[0] for path in self.written_here
        }
        for path in own | empty_dirs:
            files.remove(self.spark, f"{self.path}/{path}")
