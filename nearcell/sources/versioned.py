"""Versioned Parquet tables with atomic writes and time travel.

Spark writes each change to a new directory, `data/commit=<name>`. A small JSON manifest in `versions/` then maps each
value of the table's key, such as a date, to the commit that holds its rows. Nothing is ever overwritten, so a job can
merge into the table that it reads, a failed write has no effect, and a restore copies no data. Concurrent writers are
not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.sources.feeds import SchemaError
from nearcell.sources.files import Folder
from nearcell.sources.layout import Layout, balanced, create_zstd_writer


@dataclass(frozen=True)
class _VersionManifest:
    """The table schema, the active commit for each key, and the keys originally written by each active commit."""

    columns: dict[str, str]
    serving: dict[str, str]
    written: dict[str, list[str]]


class VersionedTable:
    """A table in which each write replaces all rows for some values of `key` and creates a new version.

    `key` is a low-cardinality column, such as a date or week. `partition_by` lists the partition columns within each
    commit. With `keep_versions`, this instance deletes its own commits once none of the last `keep_versions` versions
    references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partition_by: Sequence[str],
        layout: Layout = balanced,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.partition_by = tuple(partition_by)
        self.layout = layout
        self.keep_versions = keep_versions
        self._folder = Folder(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 before the first write.

        Versions are contiguous from 1, so an exponential search finds the latest without listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def keys(self) -> list[str]:
        """Return the key values written so far as strings, including those written with no rows."""
        return sorted(self._load(self.latest_version()).serving)

    def changed_keys(self, version_a: int, version_b: int) -> list[str]:
        """Return the key values whose active commit differs between two versions."""
        return sorted(
            {
                key
                for key, _ in self._load(version_a).serving.items()
                ^ self._load(version_b).serving.items()
            }
        )

    def read(
        self, keys: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the rows for `keys` (default: all) at `version` (default: latest).

        Only the active commits for those keys are listed. Columns added after a row was written read as null.
        """
        manifest = self._load(self.latest_version() if version is None else version)
        if not manifest.columns:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        requested_keys = (
            list(manifest.serving) if keys is None else [str(key) for key in keys]
        )
        commits = sorted(
            {manifest.serving[key] for key in requested_keys if key in manifest.serving}
        )
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in {**manifest.columns, "commit": "string"}.items()
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(self._commit_path(commit) for commit in commits))
        for commit in commits:
            if superseded_keys := [
                key
                for key in manifest.written[commit]
                if manifest.serving[key] != commit
            ]:
                df = df.filter(
                    (F.col("commit") != commit) | ~F.col(self.key).isin(superseded_keys)
                )
        if keys is not None:
            df = df.filter(F.col(self.key).isin(requested_keys))
        return df.select(*manifest.columns)

    def replace(self, df: DataFrame, keys: Iterable) -> int:
        """Replace the rows for `keys` with `df` and return the new version number.

        Keys without rows are emptied, and rows for other keys are ignored. New columns are added to the schema.
        """
        keys = sorted({str(key) for key in keys})
        version = self.latest_version()
        previous_manifest = self._load(version)
        columns = self._extended(previous_manifest.columns, dict(df.dtypes))
        commit = f"v{version + 1}-{uuid.uuid4().hex[:8]}"
        output_df = self.layout(
            df.filter(F.col(self.key).isin(keys)), self.partition_by
        )
        self._folder.claim(_commit_folder(commit))
        create_zstd_writer(output_df).partitionBy(*self.partition_by).parquet(
            self._commit_path(commit)
        )
        commit_by_key = previous_manifest.serving | dict.fromkeys(keys, commit)
        keys_by_commit = {
            name: previous_manifest.written.get(name, keys)
            for name in set(commit_by_key.values())
        }
        self._publish(
            version + 1, _VersionManifest(columns, commit_by_key, keys_by_commit)
        )
        if self.keep_versions:
            for name in self.unused_folders(self.keep_versions):
                self._folder.remove_if_claimed(name)
        return version + 1

    def merge(
        self, df: DataFrame, keys: Sequence, combine: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Upsert `keys` by applying `combine` to the union of their existing rows and `df`."""
        if set(map(str, keys)) & set(self.keys()):
            df = self.read(keys).unionByName(df, allowMissingColumns=True)
        return self.replace(combine(df), keys)

    def restore(self, version: int) -> int:
        """Create a new version with the contents of an earlier one."""
        latest = self.latest_version()
        if not 1 <= version <= latest:
            raise ValueError(f"{self.path} has no version {version}")
        self._publish(latest + 1, self._load(version))
        return latest + 1

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the commit directories under `path` that none of the last `keep_versions` versions references.

        The table owner may purge them between writes.
        """
        latest = self.latest_version()
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced = {
            _commit_folder(commit)
            for version in retained_versions
            for commit in self._load(version).written
        }
        return sorted(set(self._folder.find(_commit_folder("*"))) - referenced)

    def _extended(
        self, existing: dict[str, str], incoming: dict[str, str]
    ) -> dict[str, str]:
        for name, dtype in incoming.items():
            if existing.get(name, dtype) != dtype:
                raise SchemaError(
                    f"{self.path} holds {name} as {existing[name]}, not as {dtype}"
                )
        return existing | incoming

    def _commit_path(self, commit: str) -> str:
        return f"{self.path}/{_commit_folder(commit)}"

    def _load(self, version: int) -> _VersionManifest:
        if version == 0:
            return _VersionManifest({}, {}, {})
        return _VersionManifest(
            **json.loads(self._folder.read_text(_version_file(version)))
        )

    def _publish(self, version: int, manifest: _VersionManifest) -> None:
        self._folder.create(_version_file(version), json.dumps(asdict(manifest)))


def _commit_folder(commit: str) -> str:
    return f"data/commit={commit}"


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"
