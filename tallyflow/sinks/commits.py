"""Atomic, idempotent writes to a directory.

Each write goes to a new subdirectory, a *commit*, which becomes visible only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten, so an interrupted run does not affect readers.
A write may carry a label, such as a micro-batch ID, that serves as an idempotency key.
Concurrent readers are supported, but only one writer at a time.
"""

import re
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring

from tallyflow.storage import Folder, OwnedFolder

SaveFn = Callable[[str], None]
"""A callback that writes files to the given directory, such as ``DataFrameWriter.parquet``."""

DEFAULT_RETENTION = timedelta(hours=6)

_COMMIT_NUMBER_WIDTH = 12
_COMMIT_NAME_PATTERN = re.compile(
    r"commit=(?P<last>\d+)_(?P<first>\d+)_(?P<label>[^/]*)_[0-9a-f]+$"
)


@dataclass(frozen=True)
class Commit:
    """A completed write covering commit numbers ``first`` to ``last``. A compacted commit covers several."""

    first: int
    last: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        match = _COMMIT_NAME_PATTERN.search(path)
        return cls(int(match["first"]), int(match["last"]), match["label"], path)

    @property
    def span(self) -> int:
        return self.last - self.first + 1


class CommitLog:
    """Tracks the commits in a directory.

    A commit written by this instance is deleted once it has been superseded for longer than ``retention``,
    which gives in-flight readers time to finish. Commits from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = DEFAULT_RETENTION
    ):
        self.folder = Folder(spark, path)
        self._retention = retention
        self._own: dict[str, OwnedFolder] = {}
        self._expiring: deque[tuple[float, OwnedFolder]] = deque()
        self._live: list[Commit] | None = None

    def live(self) -> list[Commit]:
        """Return the commits that make up the current contents, oldest first."""
        live_commits: list[Commit] = []
        for commit in sorted(
            self._finished(), key=lambda commit: (-commit.last, commit.first)
        ):
            if not live_commits or commit.last < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def latest(self) -> Commit | None:
        """Return the latest commit, if any. For use by the writer only."""
        return next(reversed(self._known()), None)

    def before(self, label: str) -> list[Commit]:
        """Return the live commits preceding the write with ``label``, committed or not. For use by the writer only."""
        return self._known()[:-1] if self.ends_with(label) else self._known()

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has this label. For use by the writer only."""
        commits = self._known()
        return bool(label and commits) and commits[-1].label == label

    def add(self, save_fn: SaveFn, label: str = "") -> None:
        """Commit the output of ``save_fn``. Expired commits are deleted afterwards because it may read them."""
        commits = self._known()
        next_number = commits[-1].last + 1 if commits else 0
        self._live = [*commits, self._commit(save_fn, next_number, next_number, label)]
        while self._expiring and self._expiring[0][0] <= time.monotonic():
            self._expiring.popleft()[1].remove()

    def merge(self, commits: Sequence[Commit], save_fn: SaveFn) -> None:
        """Compact ``commits``, which must be the latest live ones, into a single commit written by ``save_fn``."""
        compacted = self._commit(
            save_fn, commits[0].first, commits[-1].last, commits[-1].label
        )
        self._live = [*self._known()[: -len(commits)], compacted]
        self._supersede(commits)

    def supersede_all_but_newest(self) -> None:
        """Mark all but the latest commit as superseded. Use when each commit is a full snapshot."""
        commits = self._known()
        self._live = commits[-1:]
        self._supersede(commits[:-1])

    def unused(self, in_use: Sequence[Commit]) -> list[str]:
        """Return the paths of the completed commits that are not in ``in_use``."""
        return sorted(
            {commit.path for commit in self._finished()}
            - {commit.path for commit in in_use}
        )

    def _known(self) -> list[Commit]:
        # This instance is the only writer, so the directory listing can be cached.
        if self._live is None:
            self._live = self.live()
        return self._live

    def _finished(self) -> list[Commit]:
        return [
            Commit.at(marker.removesuffix("/_SUCCESS"))
            for marker in self.folder.glob("commit=*/_SUCCESS")
        ]

    def _commit(self, save_fn: SaveFn, first: int, last: int, label: str) -> Commit:
        prefix = f"commit={last:0{_COMMIT_NUMBER_WIDTH}}_{first:0{_COMMIT_NUMBER_WIDTH}}_{label}"
        folder = OwnedFolder(self.folder.spark, self.folder.path, prefix)
        try:
            save_fn(folder.path)
            if not folder.glob("_SUCCESS"):
                raise RuntimeError(
                    f"{folder.path} has no _SUCCESS marker; the output committer must write one."
                )
        except BaseException:
            # The write may have committed despite the error, so invalidate the cached listing.
            self._live = None
            raise
        self._own[folder.path] = folder
        return Commit(first, last, label, folder.path)

    def _supersede(self, commits: Sequence[Commit]) -> None:
        expiry = time.monotonic() + self._retention.total_seconds()
        self._expiring.extend(
            (expiry, self._own.pop(commit.path))
            for commit in commits
            if commit.path in self._own
        )


def commit_number() -> Column:
    """Return each row's commit number. The reader's ``basePath`` must be the commit log directory."""
    return substring("commit", 1, _COMMIT_NUMBER_WIDTH).cast("long")
