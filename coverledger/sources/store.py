"""Versioned Parquet tables with atomic commits, so readers never see a partial run.

Overwriting a Parquet directory deletes it first, so a failed job loses the table and a merge cannot
read its own target. Instead, every write goes to a new directory. A small manifest, written last,
lists each table's directories and stores state such as watermarks::

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_versions/00000001.json

A store supports one writer at a time. Nothing is deleted, so earlier versions remain readable.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, localtimestamp
from pyspark.sql.types import StructType

from coverledger.concurrency import run_concurrently
from coverledger.sources.csv_files import prepare_export, commit_export
from coverledger.sources.filesystem import FileSystem, unique_name
from coverledger.sources.literal import create_literal_df
from coverledger.sources.scratch import new_scratch_path

_APPENDS_PER_COMPACTION = 8
# Parquet page row limit for sorted tables, which sets the granularity of data skipping.
_ROWS_PER_PAGE = 500

# Maps each generated column's name to the expression that derives it from the other columns.
GeneratedColumns = Mapping[str, Column]


class Store:
    """A directory of tables that are committed together. ``root`` defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "output")
        self.files = FileSystem(spark, self.root)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at ``version``, by default the latest. Version 0 is empty."""
        if version is None:
            latest_manifest = self.files.last_name(f"{self.root}/_versions/*.json")
            version = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self.manifest_path(version)))
        return Snapshot(self, version, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot().read(name)

    def draft(self) -> "Draft":
        """Start a draft of the next version. Readers cannot see it until it is published."""
        latest = self.snapshot()
        # The previous run may have failed after publishing but before committing its exports.
        latest.release_exports()
        return Draft(self, latest.version + 1, latest.tables, latest.state)

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Yield a draft and publish it if the ``with`` block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite and publish a single table, and return its stored rows."""
        with self.commit() as draft:
            return draft.replace(name, rows)

    def superseded_folders(self) -> list[str]:
        """List the data directories that the latest version does not reference.

        A retention job can delete them once no run is writing and their readers have finished.
        """
        latest, superseded = self.snapshot(), []
        for name in sorted(latest.tables):
            referenced = {folder.split("/")[0] for folder in latest.folders(name)}
            unreferenced = (
                set(self.files.names(f"{self.root}/{name}/write=*")) - referenced
            )
            superseded += [
                f"{self.root}/{name}/{folder}" for folder in sorted(unreferenced)
            ]
        return superseded

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


class Snapshot:
    """The tables, saved ``state`` and staged ``exports`` of a single version."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict[str, dict],
        state: dict[str, Any],
        exports: dict[str, str] | None = None,
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.state = state
        self.exports = exports or {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, relative to ``<root>/<table>``."""
        return self.tables[name]["folders"] if name in self else []

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"no table {name!r} in version {self.version} of {self.store.root}"
            )
        return self._scan(name, self.folders(name))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def release_exports(self) -> None:
        """Move this version's staged exports to their final paths, skipping any already moved."""
        root, fs = self.store.root, self.store.files
        for name, staging_dir in self.exports.items():
            if fs.exists(f"{root}/{staging_dir}"):
                commit_export(fs, f"{root}/{staging_dir}", f"{root}/{name}")

    def _schema(self, name: str) -> StructType:
        return (
            StructType.fromJson(self.tables[name]["schema"])
            if name in self
            else StructType()
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = self._schema(name)
        base_path = f"{self.store.root}/{name}"
        if not folders:
            return create_literal_df(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            *schema.names
        )


class Draft(Snapshot):
    """An uncommitted version. Single-table writes return the written rows, read back from storage.

    Different tables can be written concurrently from separate threads.
    """

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        generated: GeneratedColumns | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``.

        In a partitioned write, ``generated`` columns are recomputed after the shuffle rather than
        shuffled.
        """
        return self._write(name, rows, rows.schema, [], partition_by, generated)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.store.spark,
            *[partial(self.replace, *table) for table in tables.items()],
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Append rows, merging schemas. Columns missing from either side are filled with null.

        Tiered compaction limits the number of directories: every eight appends are compacted into
        one directory, every eight of those into another, and so on. Each row is therefore rewritten
        only a logarithmic number of times, and the initial load, usually the largest, is never
        rewritten. ``compact_fn`` can reduce the rows during compaction.

        ``sort_by`` enables data skipping for reads that filter on a few values of that column.
        """
        write = partial(self._write, name, sort_by=sort_by)
        if name not in self:
            return write(rows, rows.schema, [])
        append_count = tier_count = self.tables[name].get("appends", 0)
        while tier_count and tier_count % _APPENDS_PER_COMPACTION == 0:
            retained_folders = self.folders(name)[:-_APPENDS_PER_COMPACTION]
            merged_df = self._scan(name, self.folders(name)[-_APPENDS_PER_COMPACTION:])
            write(
                compact_fn(merged_df) if compact_fn else merged_df,
                self._schema(name),
                retained_folders,
            )
            tier_count //= _APPENDS_PER_COMPACTION
        written_df = write(rows, self._widened(name, rows), self.folders(name))
        self.tables[name]["appends"] = append_count + 1
        return written_df

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        partition_values: Collection[str],
        generated: GeneratedColumns | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``partition_values`` with ``rows``, keeping all others."""
        replaced_partitions = {f"{partition_by}={value}" for value in partition_values}
        retained_folders = [
            folder
            for folder in self.folders(name)
            if folder.split("/")[-1] not in replaced_partitions
        ]
        return self._write(
            name,
            rows,
            self._widened(name, rows),
            retained_folders,
            partition_by,
            generated,
        )

    def export(self, name: str, rows: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Stage a CSV export that replaces ``<root>/<name>`` when this draft is published."""
        staging_path = prepare_export(rows, f"{self.store.root}/{name}", order_by)
        self.exports[name] = posixpath.basename(staging_path)

    def audited(self, rows: DataFrame) -> DataFrame:
        """Add the audit columns ``batch_id`` (this version number) and ``loaded_at``."""
        return rows.withColumns(
            {
                "batch_id": lit(self.version).cast("bigint"),
                "loaded_at": localtimestamp(),
            }
        )

    def publish(self) -> None:
        """Atomically commit all tables and state, then move staged exports into place."""
        staging_path = f"{self.store.root}/_versions/{unique_name()}.pending"
        manifest = json.dumps(
            {"tables": self.tables, "state": self.state, "exports": self.exports}
        )
        self.store.files.write_text(staging_path, manifest)
        self.store.files.rename(staging_path, self.store.manifest_path(self.version))
        self.release_exports()

    def _widened(self, name: str, rows: DataFrame) -> StructType:
        table_schema = self._schema(name)
        for field in rows.schema:
            if field.name in table_schema.names:
                if field.simpleString() != table_schema[field.name].simpleString():
                    raise TypeError(f"{name}.{field.name} is stored with another type")
            else:
                table_schema.add(field)
        return table_schema

    def _write(
        self,
        name: str,
        rows: DataFrame,
        schema: StructType,
        retained_folders: list[str],
        partition_by: str | None = None,
        generated: GeneratedColumns | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        folder = f"write={unique_name()}"
        path = f"{self.store.root}/{name}/{folder}"
        new_folders = [folder]
        if partition_by:
            # Rebalance so a small partition gets one file and a hot one is split across tasks.
            rebalanced_df = rows.hint("rebalance", partition_by).sortWithinPartitions(
                partition_by
            )
            output_df = (
                rebalanced_df.withColumns(dict(generated))
                if generated
                else rebalanced_df
            )
            # Snappy does not compress hexadecimal keys at all, whereas Zstandard halves their size.
            output_df.write.parquet(path, partitionBy=partition_by, compression="zstd")
            partitions = self.store.files.names(f"{path}/{partition_by}=*")
            new_folders = [f"{folder}/{partition}" for partition in partitions]
        elif sort_by:
            sorted_df = rows.hint("rebalance", sort_by).sortWithinPartitions(sort_by)
            sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            ).parquet(path)
        else:
            rows.write.parquet(path)
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._scan(name, new_folders)
