"""Idempotent, atomic updates to a table stored as plain Parquet.

An update writes its added rows and deleted keys to new directories, then commits under the next
version number in ``_commits``. Readers see only committed updates, so a job can safely stop at any
point. Superseded rows are filtered out at read time (merge-on-read). Files are never modified or
deleted.

Concurrency is optimistic: only one writer can commit each version. If another writer has committed
since this one last read or wrote, the update fails without affecting the table, or is skipped if
the other writer committed the same batch.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import bloom_prefilter, anti_join
from tillroll.sources.files import (
    join_path,
    create_empty_file,
    exists,
    list_names,
    publish,
    size_in_bytes,
)
from tillroll.sources.schemas import Schema, to_ddl

_ROWS = "rows"
_DELETED = "deleted"
_LOG = "_commits"
_BATCHES = "_batches"


class ConcurrentUpdateError(RuntimeError):
    """Another writer committed first. Read the table again and retry the update."""


class _Commit(NamedTuple):
    version: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "_".join(self)


@dataclass
class SavedTable:
    """A table at ``path`` whose upserts and deletes match rows on ``key``. Null keys never match.

    An update may be given a ``batch`` name as an idempotency key. The name is stored in the commit
    and later updates with that name are skipped, so a replayed batch is applied only once.

    The ``partition_by`` column must have bounded cardinality and no nulls.

    The table is compacted once at least ``compact_after`` updates have accumulated and their total
    size reaches that of the last full rewrite. This keeps reads cheap, at a cost proportional to
    the data written. Pass None to schedule :meth:`compact` yourself.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    partition_by: str | None = None
    compact_after: int | None = 16
    # This instance's cached view of the last full rewrite and later commits, and their sizes.
    _seen: list[_Commit] | None = field(default=None, init=False, repr=False)
    _sizes: dict[_Commit, int] = field(default_factory=dict, init=False, repr=False)
    # Streams write from their own thread; a slow reader must not reset ``_seen`` to a stale value.
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later updates."""
        return self._read(self._current_commits(), lambda df: df)

    def read_like(self, lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return current rows matching ``lookup_df`` on ``columns``, plus a few false positives.

        The scan is pruned to the partitions in ``lookup_df`` and Bloom-filtered before any shuffle.
        If the table has a key, it must include ``columns`` and the partition column.
        """
        commits, partition_filter = self._current_commits(), F.lit(True)
        if commits and self.partition_by:
            partition_values = [
                value
                for (value,) in lookup_df.select(self.partition_by).distinct().collect()
            ]
            partition_filter = F.col(self.partition_by).isin(partition_values)
        return self._read(
            commits,
            lambda df: bloom_prefilter(df.filter(partition_filter), lookup_df, columns),
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._current_commits()

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        attempted_versions = list_names(
            self.spark, join_path(self.path, _BATCHES, f"name={batch}")
        )
        commits = (self._commit(int(version)) for version in attempted_versions)
        return any(commit and commit.batch == batch for commit in commits)

    def replace(self, df: DataFrame, *, batch: str = "") -> None:
        """Overwrite the table's contents with ``df``."""
        self._update("replace", df, None, batch)

    def append(
        self, df: DataFrame, *, delete: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Append ``df``, after deleting all rows whose key is in ``delete``."""
        self._update("append", df, delete, batch)

    def upsert(
        self, df: DataFrame, *, delete: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Like :meth:`append`, but also replace all existing rows whose key is in ``df``."""
        self._update("upsert", df, delete, batch)

    def compact(self) -> None:
        """Rewrite the current rows into one directory, so that reading them is a plain scan."""
        df = self.read()
        self.replace(
            df.hint("rebalance", self.partition_by) if self.partition_by else df
        )

    def unused_folders(self) -> list[str]:
        """List directories outside the current snapshot, removable while no job uses the table."""
        active_commit_names = {commit.name for commit in self._current_commits()}
        return [
            join_path(self.path, subdir, name)
            for subdir in (_ROWS, _DELETED)
            for name in list_names(self.spark, join_path(self.path, subdir))
            if name.removeprefix("commit=") not in active_commit_names
        ]

    @property
    def _key_schema(self) -> Schema:
        return {name: self.schema[name] for name in self.key}

    def _update(
        self, kind: str, df: DataFrame, delete: DataFrame | None, batch: str
    ) -> None:
        if not self.key and (kind == "upsert" or delete is not None):
            raise ValueError(f"{self.path} has no key to upsert or delete by")
        if not re.fullmatch(r"[A-Za-z0-9_.-]*", batch):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-': {batch!r}"
            )
        if batch and self.has_batch(batch):
            return

        prior_commits = self._current_commits() if self._seen is None else self._seen
        version = int(prior_commits[-1].version) + 1 if prior_commits else 0
        kind = kind if delete is None else f"{kind}-delete"
        commit = _Commit(f"{version:09d}", kind, uuid.uuid4().hex[:12], batch)
        typed_df = _cast_to_schema(df, self.schema)
        typed_df.write.parquet(
            self._folder(_ROWS, commit), partitionBy=self.partition_by
        )
        if delete is not None:
            _cast_to_schema(delete, self._key_schema).write.parquet(
                self._folder(_DELETED, commit)
            )

        if self._record(commit):
            with self._lock:
                self._seen = [commit] if kind == "replace" else [*prior_commits, commit]
            if self._is_worth_compacting(self._seen):
                self.compact()
        elif not (batch and self.has_batch(batch)):
            raise ConcurrentUpdateError(
                f"another writer has taken version {version} of {self.path}"
            )

    def _record(self, commit: _Commit) -> bool:
        """Try to publish the commit. For a named batch, first index the attempted version."""
        if commit.batch:
            batch_index_dir = join_path(self.path, _BATCHES, f"name={commit.batch}")
            create_empty_file(
                self.spark, join_path(batch_index_dir, commit.version, commit.attempt)
            )
        staging_dir = join_path(self.path, _LOG, f"_{commit.attempt}")
        create_empty_file(self.spark, join_path(staging_dir, commit.name))
        return publish(self.spark, staging_dir, self._log_entry(int(commit.version)))

    def _is_worth_compacting(self, commits: Sequence[_Commit]) -> bool:
        if not self.compact_after or len(commits) <= self.compact_after:
            return False
        self._sizes = {
            commit: self._sizes.get(commit) or self._size(commit) for commit in commits
        }
        base_size, *update_sizes = self._sizes.values()
        return sum(update_sizes) >= base_size

    def _size(self, commit: _Commit) -> int:
        subdirs = (_ROWS, _DELETED) if "delete" in commit.kind else (_ROWS,)
        return sum(
            size_in_bytes(self.spark, self._folder(subdir, commit))
            for subdir in subdirs
        )

    def _read(
        self, commits: Sequence[_Commit], prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = prefilter(self._scan(_ROWS, commits, self.schema))
        upserts = [commit for commit in commits[1:] if "upsert" in commit.kind]
        deletes = [commit for commit in commits[1:] if "delete" in commit.kind]
        if upserts or deletes:
            upserted_keys = self._scan(_ROWS, upserts, self._key_schema)
            tombstones = prefilter(
                upserted_keys.union(self._scan(_DELETED, deletes, self._key_schema))
            )
            is_superseded = F.col("rows._version") < F.col("others._version")
            df = anti_join(df, tombstones, self.key, is_superseded)
        return df.drop("_version")

    def _current_commits(self) -> list[_Commit]:
        """Return the last full rewrite and all later commits, oldest first."""
        with self._lock:
            cached_commits, new_commits = self._seen or [], []
            known_version = int(cached_commits[-1].version) if cached_commits else -1
            for version in range(
                self._newest_version(known_version), known_version, -1
            ):
                new_commits.append(self._commit(version))
                if new_commits[-1].kind == "replace":
                    cached_commits = []
                    break
            self._seen = [*cached_commits, *reversed(new_commits)]
            return self._seen

    def _newest_version(self, known_version: int) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""
        step = 1
        while exists(self.spark, self._log_entry(known_version + step)):
            known_version = known_version + step
            step = 2 * step
        while step := step // 2:
            if exists(self.spark, self._log_entry(known_version + step)):
                known_version += step
        return known_version

    def _commit(self, version: int) -> _Commit | None:
        names = list_names(self.spark, self._log_entry(version), "[0-9]*")
        return next((_Commit(*name.split("_", 3)) for name in names), None)

    def _log_entry(self, version: int) -> str:
        return join_path(self.path, _LOG, f"{version:09d}")

    def _folder(self, subdir: str, commit: _Commit) -> str:
        return join_path(self.path, subdir, f"commit={commit.name}")

    def _scan(
        self, subdir: str, commits: Sequence[_Commit], schema: Schema
    ) -> DataFrame:
        read_schema = {**schema, "commit": "string"}
        if commits:
            reader = self.spark.read.schema(to_ddl(read_schema)).option(
                "basePath", join_path(self.path, subdir)
            )
            df = reader.parquet(*[self._folder(subdir, commit) for commit in commits])
        else:
            null_columns = {
                name: F.lit(None).cast(sql_type)
                for name, sql_type in read_schema.items()
            }
            df = self.spark.range(0).limit(0).withColumns(null_columns)
        version = F.substring_index("commit", "_", 1).cast("int")
        return df.select(*schema, version.alias("_version"))


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return df.select(*[F.col(name).cast(sql_type) for name, sql_type in schema.items()])
