"""Immutable revision directories for atomic table updates.

Parquet cannot be updated in place, and overwriting a directory deletes the old table before the new
one exists. Each write therefore goes to a new numbered subdirectory, which readers ignore until it
is published. A failed write leaves the table unchanged. A single writer at a time is assumed.
"""

import re

from pyspark.sql import SparkSession

from tillbook.sources import files

_REVISION_PATTERN = re.compile(r"revision=(\d+)")
_COMMIT_MARKER = "_PUBLISHED"


class RevisionStore:
    """Manages the numbered revision directories under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def draft(self) -> str:
        """Return the path for the next revision. Numbers of abandoned drafts are not reused."""
        return self._folder(max(self._numbers(), default=0) + 1)

    def publish(self, draft_path: str, whole: bool) -> None:
        """Commit a finished draft. ``whole`` marks a full snapshot, superseding all before it."""
        files.write_json(self.spark, self._marker(draft_path, whole), {})

    def latest(self) -> str | None:
        """Return the path of the latest published revision, or None if there is none."""
        for path in map(self._folder, reversed(self._numbers())):
            if any(
                files.exists(self.spark, self._marker(path, whole))
                for whole in (True, False)
            ):
                return path
        return None

    def current(self) -> list[str]:
        """List the latest full snapshot and the partial revisions published since, oldest first."""
        partial_paths = []
        for number in reversed(self._numbers()):
            path = self._folder(number)
            if files.exists(self.spark, self._marker(path, whole=True)):
                return [path, *reversed(partial_paths)]
            if files.exists(self.spark, self._marker(path, whole=False)):
                partial_paths.append(path)
        return []

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need. Cleanup is left to the caller."""
        current_paths = self.current()
        all_paths = [self._folder(number) for number in self._numbers()]
        return all_paths[: all_paths.index(current_paths[0])] if current_paths else []

    def _numbers(self) -> list[int]:
        matches = map(
            _REVISION_PATTERN.fullmatch, files.list_names(self.spark, self.root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _folder(self, number: int) -> str:
        return f"{self.root}/revision={number}"

    @staticmethod
    def _marker(revision_path: str, whole: bool) -> str:
        return f"{revision_path}/{_COMMIT_MARKER}_{'WHOLE' if whole else 'PART'}"
