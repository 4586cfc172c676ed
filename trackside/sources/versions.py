"""Version manifests and optimistic concurrency control for published tables.

Nothing is overwritten in place. Every change is written to a new version directory::

    hourly_wait/version=7/window_day=2020-03-21/    current: version 8 did not touch this day
    hourly_wait/version=7/window_day=2020-03-22/    superseded
    hourly_wait/version=8/window_day=2020-03-22/    current
    hourly_wait/version=8/_pieces                   manifest listing the two current partitions
    hourly_wait/_head/8-9                           8 is published, 9 has been started

A writer renames the head marker it last saw, once to begin a version and once to publish it. The
rename acts as a compare-and-swap: it fails if another writer has moved the head in the meantime.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from trackside.files import HadoopPath

# How long a superseded version is retained for in-flight readers.
READER_GRACE_S = 3600
# How long to retry listing the head marker before treating it as lost.
_HEAD_PATIENCE_S = 5


class ConcurrentWriteError(RuntimeError):
    """Another writer has changed a table since this one opened it."""


class PartitionVersion(NamedTuple):
    """One version of one partition. An unpartitioned table has one, with an empty ``subfolder``."""

    version: int
    subfolder: str

    @classmethod
    def at(cls, path: str) -> PartitionVersion:
        """The piece at a path such as ``version=7/window_day=2020-03-21``."""
        version_dir, _, subfolder = path.partition("/")
        return cls(int(version_dir.removeprefix("version=")), subfolder)

    @property
    def path(self) -> str:
        """The data directory, relative to the table root."""
        return f"version={self.version}/{self.subfolder}"

    @property
    def index_path(self) -> str:
        """The index directory, for tables that have an index."""
        return f"version={self.version}/_index/{self.subfolder}"

    @property
    def value(self) -> str:
        """The partition value as a string."""
        return unquote(self.subfolder.partition("=")[2])


class VersionHead(NamedTuple):
    """The latest published and latest started version numbers, both initially 0."""

    published: int = 0
    begun: int = 0

    @property
    def path(self) -> str:
        """The head marker path, relative to the table root."""
        return f"_head/{self.published}-{self.begun}"


class VersionStore:
    """Manages the versions in a table directory. Only ``expired`` lists version directories."""

    def __init__(self, table_dir: HadoopPath) -> None:
        self._folder = table_dir

    def head(self) -> VersionHead:
        """Return the table's current head.

        A listing can miss the marker while a writer renames it, so the listing is retried to avoid
        mistaking the table for an empty one.
        """
        deadline = time.monotonic() + _HEAD_PATIENCE_S
        while not (markers := self._folder.find("_head/*")):
            if not self._folder.has("_head"):
                return VersionHead()
            if time.monotonic() > deadline:
                raise FileNotFoundError(f"{self._folder.path} has lost its head marker")
            time.sleep(0.01)
        return max(
            VersionHead(*map(int, path.partition("/")[2].split("-")))
            for path in markers
        )

    def open_for_writing(self) -> VersionHead:
        """Return the current head, creating its marker if the table is new."""
        if not self._folder.has("_head"):
            self._folder.create(VersionHead().path)
        return self.head()

    def begin(self, head: VersionHead) -> VersionHead:
        """Reserve the next version number."""
        return self._move(head, VersionHead(head.published, head.begun + 1))

    def publish(
        self, head: VersionHead, parts: Iterable[PartitionVersion]
    ) -> VersionHead:
        """Write a manifest listing ``parts`` and commit it as the reserved version."""
        manifest = "".join(f"{part.path}\n" for part in sorted(parts))
        self._folder.write(f"version={head.begun}/_pieces", manifest.encode())
        return self._move(head, VersionHead(head.begun, head.begun))

    def _move(self, expected: VersionHead, new: VersionHead) -> VersionHead:
        try:
            self._folder.move(expected.path, new.path)
        except FileNotFoundError:
            raise ConcurrentWriteError(
                f"{self._folder.path} has another writer"
            ) from None
        return new

    def pieces(self, version: int) -> set[PartitionVersion]:
        """Return the partitions listed in a recent version's manifest."""
        manifest = (
            self._folder.read_lines(f"version={version}/_pieces") if version else []
        )
        return set(map(PartitionVersion.at, manifest))

    def published_at(self, version: int) -> datetime:
        """Return the time at which a recent version was published."""
        return self._folder.modified_at(f"version={version}/_pieces")

    def in_use(self, head: VersionHead) -> dict[int, set[PartitionVersion]]:
        """Return the partitions of each version that was current during the reader grace period."""
        cutoff = datetime.now(UTC) - timedelta(seconds=READER_GRACE_S)
        snapshots = {}
        for version in range(head.published, 0, -1):
            if self._folder.has(f"version={version}/_pieces"):
                snapshots[version] = self.pieces(version)
                if self.published_at(version) <= cutoff:
                    break
        return snapshots

    def expired(self) -> list[str]:
        """Return the version and partition directories that no reader or writer still needs."""
        head = self.head()
        live_snapshots = self.in_use(head)
        live_parts = set().union(*live_snapshots.values())
        retained = live_snapshots.keys() | {part.version for part in live_parts}
        roots = map(PartitionVersion.at, self._folder.find("version=*"))
        stale_roots = [
            r for r in roots if r.version < head.published and r.version not in retained
        ]
        orphans = (
            set(map(PartitionVersion.at, self._folder.find("version=*/*=*")))
            - live_parts
        )
        stale_parts = [part for part in orphans if part.version in retained]
        return [
            f"{self._folder.path}/{p.path}".rstrip("/")
            for p in sorted(stale_roots + stale_parts)
        ]
