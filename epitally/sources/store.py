"""Table storage with atomic commits.

Spark's ``overwrite`` mode deletes the old table before the new one is complete, and ``append``
leaves partial output when a job fails. Here every commit writes to new directories and becomes
visible only once its empty marker file exists::

    <root>/<table>/commit=<id>/...     plain Parquet or CSV
    <root>/_notices/<number>           invalidates readers' cached commit lists
    <root>/_commits/<id>               commit marker, written last

A store supports one writer at a time. :meth:`Store.expire` deletes superseded commits, but only
those written by this process. :meth:`Store.unused_paths` lists the rest for a retention policy.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.errors import ConcurrentCommitError
from epitally.functions.columns import quoted
from epitally.sources.files import FileSystem

_SCHEMA_FILE = "_schema.json"
_COMPACTION_INTERVAL = 8

# IDs of the commits that this process has started and not yet deleted.
_local_commits: set[str] = set()


class Store:
    """A directory of tables that are written atomically in numbered commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._commits: list[Commit] = []

    def commits(self) -> list["Commit"]:
        """Return all completed commits, oldest first. Cached until another writer commits."""
        if not (self._commits and self._is_still_newest(self._commits[-1])):
            markers = self.files.names(f"{self.root}/_commits")
            self._commits = [
                Commit(self, name) for name in markers if name[0].isdigit()
            ]
        return list(self._commits)

    def has(self, label: str) -> bool:
        """Return whether a commit has this label, so that callers can skip a replayed batch."""
        return _escape_path_segment(label) in {
            commit.label for commit in self.commits()
        }

    @contextmanager
    def commit(
        self, label: str = "", replace: bool = False, fold: bool = False
    ) -> Iterator["Commit"]:
        """Open a commit whose tables become visible atomically if the block exits without error.

        With ``replace``, the commit supersedes all earlier ones. ``fold`` enables tiered
        compaction: every 8th commit compacts the last 8, every 64th the last 64 and so on, which
        keeps the number of live commits small. Incremental tables must then be written with
        :meth:`Commit.append`.
        """
        live_commits = _get_live_commits(self.commits())
        number = live_commits[-1].number + 1 if live_commits else 1
        to_compact = (
            _get_commits_to_compact(live_commits, number)
            if fold and live_commits and not replace
            else []
        )
        commit_type = (
            "replace"
            if replace
            else f"fold{to_compact[0].first_number}" if to_compact else "add"
        )
        id_parts = (
            f"{number:09d}",
            commit_type,
            uuid.uuid4().hex[:12],
            _escape_path_segment(label),
        )
        parent = live_commits[-1] if live_commits and not replace else None
        commit = Commit(self, "-".join(filter(None, id_parts)), parent, to_compact)
        _local_commits.add(commit.id)
        yield commit
        if self.commits()[-1:] != live_commits[-1:]:
            raise ConcurrentCommitError(f"Another writer has changed {self.root}")
        self.files.make_folder(f"{self._notice(number)}/{commit.id}")
        self.files.write_text(commit.marker, "")
        self._commits = [*self._commits, Commit(self, commit.id)]

    def newest(self) -> "Commit":
        """Return the latest completed commit."""
        return self.live_commits()[-1]

    def live_commits(self) -> list["Commit"]:
        """Return the commits that have not been superseded, oldest first."""
        live_commits = _get_live_commits(self.commits())
        if not live_commits:
            raise FileNotFoundError(f"Nothing has been stored in {self.root}")
        return live_commits

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that every commit rewrites in full."""
        return self.newest().read(table)

    def read_all(
        self, table: str, commits: Sequence["Commit"] | None = None
    ) -> DataFrame:
        """Read an incremental table across ``commits``, which defaults to the live commits.

        Columns that are missing from a commit are null in that commit's rows.
        """
        commits = commits or self.live_commits()
        schema = commits[-1].schema(table)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{table}")
            .parquet(*(commit.path(table) for commit in commits))
            .selectExpr(*map(quoted, schema.names))
        )

    def unused_paths(self) -> list[str]:
        """List paths left by superseded or failed commits, excluding possibly in-progress writes."""
        return sorted(self._left_behind(self.live_commits()))

    def expire(self, grace_commits: int = 0) -> None:
        """Delete the :meth:`unused_paths` that this process wrote.

        Anything a reader could have opened during the last ``grace_commits`` commits is retained.
        """
        commits = self.commits()
        live_at_cutoff = _get_live_commits(
            commits[: max(0, len(commits) - grace_commits)]
        )
        unused_paths = self._left_behind(live_at_cutoff) if live_at_cutoff else {}
        expired_commits = {
            commit for commit in unused_paths.values() if commit.id in _local_commits
        }
        for path in (
            path for path, commit in unused_paths.items() if commit in expired_commits
        ):
            self.files.remove(path)
        self._commits = [commit for commit in commits if commit not in expired_commits]
        # A reader may have a retained commit cached as the latest, and needs the next notice to
        # detect that its cache is stale.
        required_notice_numbers = {commit.number + 1 for commit in self._commits}
        for commit in expired_commits:
            notice_path = self._notice(commit.number)
            if commit.number not in required_notice_numbers and self.files.names(
                notice_path
            ) == [commit.id]:
                self.files.remove(notice_path)
            _local_commits.discard(commit.id)

    def _left_behind(self, live_commits: list["Commit"]) -> dict[str, "Commit"]:
        commits_by_path = {commit.marker: commit for commit in self.commits()}
        for table in self.files.names(self.root):
            for name in (
                []
                if table.startswith("_")
                else self.files.names(f"{self.root}/{table}")
            ):
                if name.startswith("commit="):
                    commit = Commit(self, name.removeprefix("commit="))
                    commits_by_path[commit.path(table)] = commit
        in_use = set(live_commits)
        return {
            path: commit
            for path, commit in commits_by_path.items()
            if commit not in in_use and commit.number <= live_commits[-1].number
        }

    def _is_still_newest(self, commit: "Commit") -> bool:
        has_successor = self.files.exists(self._notice(commit.number + 1))
        return not has_successor and self.files.exists(commit.marker)

    def _notice(self, number: int) -> str:
        return f"{self.root}/_notices/{number:09d}"


@dataclass(frozen=True)
class Commit:
    """An atomic change to a store, with ID ``<number>-<add|replace|foldN>-<random>[-<label>]``."""

    store: Store
    id: str
    builds_on: "Commit | None" = field(default=None, compare=False)
    folded: Sequence["Commit"] = field(default=(), compare=False)

    @cached_property
    def number(self) -> int:
        return int(self.id.split("-")[0])

    @cached_property
    def first_number(self) -> int:
        """The first commit number in the range that this commit covers."""
        commit_type = self.id.split("-")[1]
        return int(
            {"add": self.number, "replace": 0}.get(
                commit_type, commit_type.removeprefix("fold")
            )
        )

    @cached_property
    def label(self) -> str:
        return "-".join(self.id.split("-")[3:])

    @property
    def marker(self) -> str:
        return f"{self.store.root}/_commits/{self.id}"

    def holds(self, table: str) -> bool:
        return self.store.files.exists(f"{self.path(table)}/{_SCHEMA_FILE}")

    def path(self, table: str) -> str:
        """Return this commit's data directory for a table."""
        return f"{self.store.root}/{table}/commit={self.id}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as Parquet, along with the table's merged schema since it was last replaced.

        The data files alone would not preserve an empty table's schema or partition column types.
        """
        df.write.partitionBy(*partition_by).parquet(self.path(table))
        parent = self.builds_on
        parent_fields = (
            parent.schema(table).fields if parent and parent.holds(table) else []
        )
        fields_by_name = {
            column.name: column for column in parent_fields + df.schema.fields
        }
        schema = StructType(list(fields_by_name.values()))
        self.store.files.write_text(f"{self.path(table)}/{_SCHEMA_FILE}", schema.json())

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows to a table, along with the rows of any commits that this one compacts."""
        if self.folded:
            df = self.store.read_all(table, self.folded).unionByName(
                df, allowMissingColumns=True
            )
        self.write(table, arrange(df), partition_by)

    def schema(self, table: str) -> StructType:
        schema_json = self.store.files.read_text(f"{self.path(table)}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def read(self, table: str) -> DataFrame:
        """Read the rows this commit wrote to a table, even if the commit is still in progress."""
        return self.store.read_all(table, [self])


def _get_live_commits(commits: list[Commit]) -> list[Commit]:
    live_commits = []
    for commit in reversed(commits):
        if not live_commits or commit.number < live_commits[-1].first_number:
            live_commits.append(commit)
    return live_commits[::-1]


def _get_commits_to_compact(
    live_commits: list[Commit], next_number: int
) -> list[Commit]:
    """Return the commits that the next commit compacts. The first (base) commit is excluded."""
    tier_size = 1
    while (next_number - live_commits[0].number) % (
        tier_size * _COMPACTION_INTERVAL
    ) == 0:
        tier_size *= _COMPACTION_INTERVAL
    return [
        commit for commit in live_commits[1:] if commit.number > next_number - tier_size
    ]


def _escape_path_segment(label: str) -> str:
    return quote(label, safe="").replace("~", "%7E").replace("%", "~")
