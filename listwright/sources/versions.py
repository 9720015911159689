"""A directory of numbered versions, each visible only once it is committed.

Overwriting a path deletes its contents first, so a failed write would lose data and a query could
not read the data it replaces. Instead, each write goes to a new subdirectory and is published by
adding a commit marker. This requires no atomic rename, so it also works on object stores.
Versions are never deleted.

Each directory should have one writer at a time. A writer that detects a concurrent commit fails
rather than overwriting it, but this is an optimistic concurrency check, not a lock.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from listwright.sources.files import Path

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)(?:-(?P<label>[\w-]+))?")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The write can be retried."""


@dataclass(frozen=True)
class Version:
    """A single write and its output subdirectory."""

    number: int
    label: str | None
    name: str
    path: str


class VersionedFolder:
    """A directory of versions, labelled by run so a restarted job can detect completed work."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(self._is_complete, self._newest_first()), None)

    def latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError``."""
        if current := self.current():
            return current
        raise FileNotFoundError(f"{self.path} has no complete version")

    def labels(self) -> Iterator[str | None]:
        """Return the labels of all committed versions, newest first."""
        return (
            version.label
            for version in self._newest_first()
            if self._is_complete(version)
        )

    def is_at(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        return next(self.labels(), None) == label

    def superseded(self) -> list[str]:
        """Return the paths of old, unreferenced versions for a retention policy to expire."""
        if not (current := self.current()):
            return []
        referenced_names = self._in_use(current)
        older_versions = (
            version
            for version in self._newest_first()
            if version.number < current.number
        )
        return [
            version.path
            for version in older_versions
            if version.name not in referenced_names
        ]

    @contextmanager
    def new_version(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version's output path and commit it if the block succeeds."""
        base_version = self.current()
        version = self.next_version(label)
        yield version.path
        self.commit(version, base_version)

    def next_version(self, label: str | None = None) -> Version:
        """Return the next unused version without creating its directory."""
        number = 1 + max(
            (version.number for version in self._newest_first()), default=0
        )
        name = "-".join(filter(None, [f"{number:08d}", label]))
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -: {label!r}"
            )
        return Version(number, label, name, f"{self.path}/{name}")

    def commit(
        self, version: Version, base_version: Version | None, **note: object
    ) -> None:
        """Write the commit marker with ``note`` as metadata. Fail if ``base_version`` is stale."""
        if self.current() != base_version:
            raise ConcurrentWriteError(
                f"{self.path} changed while {version.name} was being written"
            )
        self._marker(version).create(json.dumps(note) + "\n")

    def note(self, version: Version) -> dict:
        """Return the metadata stored in a version's commit marker."""
        return json.loads(self._marker(version).text())

    def _in_use(self, current: Version) -> set[str]:
        """Return the names of ``current`` and the versions its ``folders`` metadata references."""
        data_dirs = self.note(current).get("folders", [])
        return {current.name, *(data_dir.partition("/")[0] for data_dir in data_dirs)}

    def _newest_first(self) -> list[Version]:
        matches = filter(
            None,
            map(_VERSION_NAME_PATTERN.fullmatch, Path(self.spark, self.path).names()),
        )
        versions = (
            Version(
                int(match["number"]),
                match["label"],
                match[0],
                f"{self.path}/{match[0]}",
            )
            for match in matches
        )
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _is_complete(self, version: Version) -> bool:
        """Return whether the version's commit marker exists and is not truncated."""
        marker = self._marker(version)
        return marker.exists() and marker.text().endswith("\n")

    def _marker(self, version: Version) -> Path:
        return Path(self.spark, f"{version.path}/{_COMMIT_MARKER}")
