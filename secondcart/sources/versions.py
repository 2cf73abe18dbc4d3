"""Versioned outputs that are replaced atomically, without deleting existing data.

Each write goes to a new numbered folder and is committed by creating a marker file. Readers use
the latest committed version. An interrupted job therefore leaves its previous output intact, and
readers never see a partial write or a mix of two versions.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from secondcart import filesystem

FULL = "full"
CHANGES = "changes"

_COMMIT_MARKER = "_COMPLETE"
_VERSION_FOLDER_PATTERN = re.compile(rf"v(\d{{10}})-({FULL}|{CHANGES})-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A committed write: either a ``full`` snapshot or ``changes`` since the previous version."""

    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """The version history of one output. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[Version]:
        """Yield one committed version per number, newest first, preferring full snapshots."""
        last_number = None
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if not match or int(match[1]) == last_number:
                continue
            path = filesystem.join_path(self.path, name)
            if filesystem.exists(
                self.spark, filesystem.join_path(path, _COMMIT_MARKER)
            ):
                last_number = int(match[1])
                yield Version(last_number, match[2], path)

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"nothing has been saved in {self.path}")

    def publish(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        number: int | None = None,
    ) -> Version:
        """Write a new folder with ``write_fn``, then commit it as ``number`` or the next version."""
        if number is None:
            number = next((version.number + 1 for version in self.newest_first()), 0)
        path = filesystem.join_path(
            self.path, f"v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(path)
        filesystem.touch(self.spark, filesystem.join_path(path, _COMMIT_MARKER))
        return Version(number, kind, path)
