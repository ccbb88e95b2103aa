"""Atomic writes on plain file systems and object stores."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from creditloom.errors import NoDataError
from creditloom.storage import files

_COMMIT_MARKER = "_FINISHED"
# Zero-padded so that lexicographic order matches numeric order.
_NUMBER_FORMAT = "010d"


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder of numbered, write-once subfolders that become visible only when committed.

    A version is committed by creating a single marker file, so readers never see a partial write and
    a failed writer leaves earlier versions intact. Nothing is overwritten, renamed or deleted.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def attempts(self, number: int | None = None) -> Iterator[Version]:
        """Yield all write attempts, or those for version `number`, newest first, using one directory listing."""
        prefix = "[0-9]*" if number is None else format(number, _NUMBER_FORMAT)
        for folder in reversed(files.glob(self.spark, f"{self.path}/{prefix}-*-*")):
            padded_number, label, _attempt_id = folder.rpartition("/")[2].split("-")
            yield Version(int(padded_number), label, folder)

    def is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def newest_first(self, number: int | None = None) -> Iterator[Version]:
        """Iterate committed versions, optionally for one `number`. Lazy, so a long-running stream checks only a few."""
        return filter(self.is_finished, self.attempts(number))

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(self.newest_first())

    def latest(self) -> Version:
        if version := next(self.newest_first(), None):
            return version
        raise NoDataError(f"nothing has been published in {self.path}")

    def version(self, number: int) -> Version:
        if version := next(self.newest_first(number), None):
            return version
        raise NoDataError(f"{self.path} has no finished version {number}")

    def next_number(self) -> int:
        return next((version.number + 1 for version in self.newest_first()), 0)

    def has_reached(self, number: int) -> bool:
        """Return whether version `number` or a later one is committed."""
        return number < self.next_number()

    @contextmanager
    def new_version(
        self, number: int | None = None, label: str = "full"
    ) -> Iterator[str]:
        """Yield an output folder and commit it as a version unless the block raises."""
        number = self.next_number() if number is None else number
        folder = (
            f"{self.path}/{number:{_NUMBER_FORMAT}}-{label}-{uuid.uuid4().hex[:12]}"
        )
        yield folder
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")
