"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, so a failure leaves nothing to read. Here every
write goes to a new directory under ``<root>/_versions`` and becomes visible only once a manifest in
``<root>/_commits`` references it. The manifest also holds job metadata (``notes``), such as the
loads already merged, so a job can resume exactly where it stopped. Updates are copy-on-write per
partition, so reads are plain scans. Exports for downstream consumers move to ``<root>/<name>``
after the commit.

A store supports a single writer at a time. Old versions are never deleted, since a reader may still
be using them; ``Store.superseded`` lists the directories eligible for cleanup.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shopsignals.functions.times import to_epoch_day
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.joins import estimate_key_bytes, split_by_keys
from shopsignals.plans.scratch import new_scratch_path, scratch_scope
from shopsignals.reporting import reports_to_dataframe
from shopsignals.session import get_store_buckets
from shopsignals.sources.filesystem import Folder
from shopsignals.sources.formats import READ_OPTIONS, WRITE_OPTIONS

_COMMITS, _VERSIONS = "_commits", "_versions"
# Partition value for null dates, which sorts after every real date.
_OPEN_END = 2**31 - 1


@dataclass(frozen=True)
class Table:
    """A table definition. CSV and JSON tables are always exports; Parquet only if ``exported``.

    Updatable tables are partitioned, either by a hash of the ``bucket_by`` column or by the date
    of the ``day_by`` column. Each file is sorted by ``sort_by`` to enable data skipping for
    filters on those columns.
    """

    name: str
    schema: str
    file_format: str = "parquet"
    exported: bool = False
    key: Sequence[str] = ()
    bucket_by: str | None = None
    day_by: str | None = None
    sort_by: Sequence[str] = ()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()

    @property
    def is_export(self) -> bool:
        return self.exported or self.file_format != "parquet"

    @property
    def partitioned_by(self) -> str | None:
        return self.bucket_by or self.day_by

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.fields)
        )


class Snapshot:
    """A view of the tables and job metadata recorded in one manifest."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self._manifest = manifest
        self._folder = Folder(spark, root)

    @property
    def notes(self) -> dict[str, Any]:
        """The job metadata recorded along with the tables."""
        return self._manifest["notes"]

    @property
    def tables(self) -> list[Table]:
        """The tables that have been written."""
        return [Table(**definition) for definition in self._manifest["tables"].values()]

    def locations(self) -> dict[str, list[str]]:
        """Return the current data directories of each table."""
        return {
            table.name: self._paths(table, self._partitions(table))
            for table in self.tables
        }

    def read(
        self, table: Table, only: DataFrame | None = None, since: int | None = None
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        ``only`` filters the rows with a null-safe semi join on its columns; it is evaluated twice.
        ``since`` restricts the read to partitions on or after that epoch day.
        """
        if only is None:
            return self._scan(table, self._paths(table, self._partitions(table, since)))
        return self._split(table, only, since)[1]

    def _split(
        self, table: Table, keys_df: DataFrame, since: int | None
    ) -> tuple[set[int], DataFrame, DataFrame]:
        """Return the partitions that may contain the keys, and their matched and unmatched rows."""
        partitions = self._partitions(table, since)
        key_bytes = 0
        if table.partitioned_by in keys_df.columns and partitions:
            key_partitions, key_bytes = keys_df.agg(
                collect_set(self._partition(table)), estimate_key_bytes(keys_df)
            ).first()
            partitions &= set(key_partitions)
        elif partitions:
            key_bytes = keys_df.agg(estimate_key_bytes(keys_df)).first()[0]
        df = self._scan(table, self._paths(table, partitions))
        return partitions, *split_by_keys(df, keys_df, key_bytes)

    def _versions(self, table: Table) -> dict[str, list[int]]:
        """Return the table's versions, each mapped to its active partitions."""
        return self._manifest["versions"].get(table.name, {})

    def _partitions(self, table: Table, since: int | None = None) -> set[int]:
        active_ids = {
            part_id
            for part_ids in self._versions(table).values()
            for part_id in part_ids
        }
        return {part_id for part_id in active_ids if since is None or part_id >= since}

    def _partition(self, table: Table) -> Column:
        if table.day_by:
            return coalesce(to_epoch_day(col(table.day_by)), lit(_OPEN_END))
        return pmod(xxhash64(table.bucket_by), lit(self._manifest["buckets"]))

    def _paths(self, table: Table, partitions: Collection[int]) -> list[str]:
        return [
            self._path(table, version, part_id)
            for version, part_ids in self._versions(table).items()
            for part_id in part_ids
            if part_id in partitions
        ]

    def _path(self, table: Table, version: str, part_id: int) -> str:
        folder = _version_folder(table, version)
        if table.is_export and not self._folder.has(folder):
            folder = table.name
        return f"{self.root}/{folder}" + (
            f"/part={part_id}" if table.partitioned_by else ""
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return reports_to_dataframe(self.spark, [], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema).options(
            **READ_OPTIONS[table.file_format]
        )
        return reader.load(paths, table.file_format)


class Draft(Snapshot):
    """Uncommitted changes, invisible to other readers. A transaction reads its own writes.

    Different tables may be written concurrently.
    """

    _numbering = Lock()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        if table.is_export and self._versions(table):
            raise ValueError(f"the export {table.name} can only be replaced")
        return self._write(table, self._new_version(), self._clustered(table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._versions(table).clear()
        return self.append(table, df)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        version, writes = self._new_version(), []
        for table, df in dfs_by_table.items():
            self._versions(table).clear()
            writes.append(
                partial(self._write, table, version, self._clustered(table, df))
            )
        run_concurrently(self.spark, *writes)

    def update(
        self,
        table: Table,
        only: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        since: int | None = None,
    ) -> None:
        """Replace the rows that ``read(table, only, since)`` selects with their ``transform``.

        If ``only`` is small, other rows in the affected partitions are copied without a shuffle.
        """
        affected_ids, matched_df, unmatched_df = self._split(table, only, since)
        updated_df = unmatched_df.union(self._clustered(table, transform(matched_df)))
        versions = self._versions(table)
        for version in list(versions):
            versions[version] = [
                part_id for part_id in versions[version] if part_id not in affected_ids
            ]
            if not versions[version]:
                del versions[version]
        self._write(table, self._new_version(), updated_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` on the table's key. ``df`` is evaluated several times."""
        self.update(table, df.select(*table.key), lambda _: df)

    def _new_version(self) -> str:
        with self._numbering:
            self._manifest["writes"] += 1
            return f"{self._manifest['writes']:010d}-{uuid.uuid4().hex[:8]}"

    def _clustered(self, table: Table, df: DataFrame) -> DataFrame:
        df = table.conform(df)
        if not table.partitioned_by:
            return df
        with_partition_df = df.withColumn("part", self._partition(table))
        return with_partition_df.hint("rebalance", "part").drop("part")

    def _write(self, table: Table, version: str, df: DataFrame) -> DataFrame:
        folder = f"{self.root}/{_version_folder(table, version)}"
        partition_cols = []
        if table.partitioned_by:
            df = df.withColumn("part", self._partition(table))
            partition_cols = ["part"]
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        writer = df.write.options(**WRITE_OPTIONS[table.file_format]).partitionBy(
            *partition_cols
        )
        writer.save(folder, table.file_format)

        names = Folder(self.spark, folder).names() if partition_cols else ["part=0"]
        written_ids = [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]
        self._manifest["tables"][table.name] = asdict(table)
        if written_ids:
            self._manifest["versions"].setdefault(table.name, {})[version] = written_ids
        return self._scan(
            table, [self._path(table, version, part_id) for part_id in written_ids]
        )


class Store(Snapshot):
    """A table store as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{root}/{_COMMITS}")
        self.commit_count = self._count_commits()
        if self.commit_count:
            manifest = json.loads(
                self._commits.read_text(_manifest_name(self.commit_count))
            )
        else:
            manifest = {"tables": {}, "versions": {}, "notes": {}, "writes": 0}
            manifest["buckets"] = get_store_buckets(spark)
        super().__init__(spark, root, manifest)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Draft]:
        """Yield a transaction, then commit its writes and ``notes`` unless the block raises.

        Intermediate tables created inside the block are released when it exits.
        """
        manifest = copy.deepcopy(self._manifest)
        manifest["notes"].update(notes)
        with scratch_scope(self.spark):
            yield Draft(self.spark, self.root, manifest)
        self._publish(manifest)
        self.hand_over()

    def hand_over(self) -> None:
        """Move committed exports to their final paths, including any left by an interrupted run.

        The previous export is archived under ``_versions``. Both steps rename a whole directory, so
        readers never see a mix of two runs.
        """
        for table in self.tables:
            for version in self._versions(table) if table.is_export else ():
                staged_folder = _version_folder(table, version)
                if not self._folder.has(staged_folder):
                    continue
                if self._folder.has(table.name):
                    self._folder.move(table.name, f"{staged_folder}-predecessor")
                self._folder.move(staged_folder, table.name)

    def compact(self) -> None:
        """Rewrite every non-export table to compact the small files left by many commits."""
        with self.commit() as txn:
            for table in self.tables:
                if not table.is_export:
                    txn.replace(table, self.read(table))

    def superseded(self) -> list[str]:
        """List the directories that can be deleted once readers of older snapshots have finished.

        Versions newer than this commit are excluded, since a running job may be writing them.
        """
        next_version = f"{self._manifest['writes'] + 1:010d}"
        stale_paths = []
        for table in self.tables:
            active_versions = self._versions(table)
            for version in Folder(
                self.spark, f"{self.root}/{_VERSIONS}/{table.name}"
            ).names():
                folder = f"{self.root}/{_version_folder(table, version)}"
                if version in active_versions:
                    active_names = {
                        f"part={part_id}" for part_id in active_versions[version]
                    }
                    names = set(Folder(self.spark, folder).names()) - active_names
                    stale_paths += [
                        f"{folder}/{name}" for name in names if name.startswith("part=")
                    ]
                elif version < next_version:
                    stale_paths.append(folder)
        return sorted(stale_paths)

    def _publish(self, manifest: dict[str, Any]) -> None:
        self._commits.publish_text(
            _manifest_name(self.commit_count + 1), json.dumps(manifest)
        )
        self.commit_count += 1
        self._manifest = manifest

    def _count_commits(self) -> int:
        """Count the consecutively numbered commits by exponential search, avoiding a listing."""

        def is_missing(commit_number: int) -> bool:
            return not self._commits.has(_manifest_name(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def _version_folder(table: Table, version: str) -> str:
    return f"{_VERSIONS}/{table.name}/{version}"


def _manifest_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
