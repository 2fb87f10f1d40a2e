"""Safely overwrite existing output.

New output is staged next to the old and swapped in with two renames once it is complete. Output
from previous runs is never deleted: it moves to the hidden sibling folder ``_replaced``, from
which it can be restored. On an object store, renaming copies the files and is not atomic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from forecourt.sources import storage
from forecourt.sources.storage import ManagedFolder, join_path

BACKUP_FOLDER = "_replaced"

# The subfolders of a saved Spark ML model.
MODEL_SUBFOLDERS = ("data", "metadata")


class OutputTransaction:
    """Context manager that commits all staged outputs together, only if the block succeeds.

    DataFrames read from a staging path must be reloaded after the commit. Only one job may write
    to a location at a time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._drafts: dict[str, ManagedFolder] = {}
        self._by_partition: set[str] = set()
        self._retired: list[str] = []
        self._replaced: list[ManagedFolder] = []

    def __enter__(self) -> OutputTransaction:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info) -> None:
        try:
            if exc_type is None:
                self._switch()
        finally:
            for staging_folder in self._drafts.values():
                staging_folder.remove()

    def draft(self, location: str, allowed_subfolders: Collection[str] = ()) -> str:
        """Return a staging path for a location. Only an existing empty folder is written in place.

        Raises ``ValueError`` if the location contains anything other than previous output, which
        may include ``allowed_subfolders``.
        """
        if storage.exists(self._spark, location) and storage.is_missing_or_empty(
            self._spark, location
        ):
            return location
        if not storage.exists(self._spark, join_path(location, "_SUCCESS")):
            for name in storage.list_names(self._spark, location):
                if not (
                    name.startswith("part-")
                    or "=" in name
                    or name in allowed_subfolders
                ):
                    raise ValueError(
                        f"{location} holds {name}, which is not earlier output"
                    )
        target = storage.qualify_path(self._spark, location)
        self._drafts[target] = ManagedFolder.inside(
            self._spark, target.rpartition("/")[0], "_draft-"
        )
        return join_path(self._drafts[target].location, "new")

    def draft_partitions(self, location: str) -> str:
        """Like ``draft``, but overwrite only the partitions written and keep all others."""
        if storage.is_missing_or_empty(self._spark, location):
            return location
        self._by_partition.add(storage.qualify_path(self._spark, location))
        return self.draft(location)

    def retire(self, location: str) -> None:
        """Move stale output to the backup folder on commit, so it is not mistaken for current data.

        A location without a ``_SUCCESS`` file is left untouched.
        """
        if storage.is_file(self._spark, join_path(location, "_SUCCESS")):
            self._retired.append(storage.qualify_path(self._spark, location))

    def _aside(self, target: str) -> str:
        parent, _, name = target.rpartition("/")
        prefix = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-"
        self._replaced.append(
            ManagedFolder.inside(self._spark, join_path(parent, BACKUP_FOLDER), prefix)
        )
        return self._replaced[-1].location

    def _moves(self, staging_path: str, target: str) -> Iterator[tuple[str, str]]:
        if storage.is_missing_or_empty(self._spark, target):
            yield staging_path, target
            return
        backup_path = self._aside(target)
        if target not in self._by_partition:
            yield from [(target, backup_path), (staging_path, target)]
            return
        for name in storage.list_names(self._spark, staging_path):
            if storage.exists(self._spark, join_path(target, name)):
                yield join_path(target, name), join_path(backup_path, name)
            yield join_path(staging_path, name), join_path(target, name)

    def _switch(self) -> None:
        """Commit the staged outputs, rolling back completed renames if any rename fails."""
        moves = [(target, self._aside(target)) for target in self._retired]
        completed_moves = []
        for target, staging_folder in self._drafts.items():
            moves += self._moves(join_path(staging_folder.location, "new"), target)
        try:
            for source, target in moves:
                storage.rename(self._spark, source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                storage.rename(self._spark, target, source)
            raise


class RefreshableOutput:
    """An output overwritten repeatedly in one run. The run's own older versions are deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._holds_own_version = False

    def refresh(self, write: Callable[[str], object]) -> None:
        """Call ``write`` with a staging path and replace the output with what it writes."""
        with OutputTransaction(self._spark) as transaction:
            write(transaction.draft(self._location))
        if self._holds_own_version:
            for backup_folder in transaction._replaced:
                backup_folder.remove()
        self._holds_own_version = True
