"""Parquet tables with atomic multi-table commits.

Overwriting partitions in place is unsafe for jobs that merge into their own output: a failure
between two partitions leaves a mix of old and new data that a restart cannot distinguish. Instead,
every write goes to new directories, such as ``ledger/period=2024-02-29/run_id=7/write_id=<id>``,
and a small manifest lists the active ones. Nothing is ever deleted. A store supports a single
writer: a concurrent writer is rejected on file systems with atomic renames, but object stores do
not guarantee this.
"""

import json
import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import count
from posixpath import dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    spark_partition_id,
    str_to_map,
)
from pyspark.sql.types import StructType

from tieout.schemas import TEXT, build_schema
from tieout.sources.files import SharedPath

log = logging.getLogger(__name__)

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of salt buckets per table partition, applied before Spark sizes the write tasks.
WRITE_SALT_BUCKETS = 8

# Compaction threshold: this many directories in the same partition and generation are compacted
# into one of the next generation. This keeps both manifest size and write amplification
# logarithmic in the number of appends.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Table:
    """A table definition. Partition overwrites require the first partition column to be a date."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


class Store:
    """The latest committed snapshot of a directory's tables, plus this instance's own writes.

    ``notes`` holds job progress metadata, such as the deliveries merged so far. It is committed
    atomically with the data it describes, which gives exactly-once processing across restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        last_commit = SharedPath(spark, f"{self.path}/_commits").last_name("*.json")
        self._version = int(last_commit.removesuffix(".json")) if last_commit else 0
        manifest = (
            json.loads(self._manifest(self._version).read_text()) if last_commit else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._folders

    def holds(self, table: Table, partition_date: date) -> bool:
        """Return whether the table has rows for the given date."""
        return bool(self._folders_of(table, [partition_date]))

    def read(
        self, table: Table, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally pruned to the given dates."""
        return self._read(table, self._folders_of(table, dates))

    def partitions(self, table: Table) -> DataFrame:
        """Return the date and numeric values of non-empty partitions, using only the manifest."""
        partition_paths = sorted(set(map(dirname, self._folders_of(table))))
        path_col = explode(lit(partition_paths).cast("array<string>")).alias("folder")
        spec = str_to_map("folder", lit("/"), lit("="))
        partition_values = [
            nullif(spec[name], lit(NULL_PARTITION)).cast(table.schema[name].dataType)
            for name in table.partition_by
        ]
        paths_df = self.spark.range(1, numPartitions=1).select(path_col)
        return paths_df.select(partition_values).toDF(*table.partition_by)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self.replace(table, df, dates=())

    def replace(
        self, table: Table, df: DataFrame, dates: Collection[date | None] | None = None
    ) -> None:
        """Overwrite the table, or only the partitions for ``dates``, and compact if needed."""
        self._swap(table, self._folders_of(table, dates), df, generation=0)
        for generation in count():
            candidates = [
                path
                for path in self._folders_of(table)
                if f"write_id=g{generation}-" in path
            ]
            dir_counts = Counter(map(dirname, candidates))
            to_compact = [
                path
                for path in candidates
                if dir_counts[dirname(path)] >= FOLDERS_PER_MERGE
            ]
            if not to_compact:
                break
            self._swap(table, to_compact, self._read(table, to_compact), generation + 1)

    def clear(self, *tables: Table) -> None:
        """Drop the tables from the manifest without deleting their files."""
        for table in tables:
            self._folders.pop(table.name, None)

    def commit(self, **notes: Any) -> None:
        """Atomically publish all writes since the last commit and update ``notes``."""
        self.notes.update(notes)
        manifest = json.dumps({"folders": self._folders, "notes": self.notes})
        self._manifest(self._version + 1).create_text(manifest)
        self._version += 1
        log.info("Committed version %d of %s", self._version, self.path)

    def unused_folders(self, table: Table) -> list[str]:
        """List replaced and orphaned directories, which are safe to delete while no job runs."""
        unreferenced = set(self._list(table, "*")) - set(self._folders_of(table))
        return [f"{self.path}/{table.name}/{folder}" for folder in sorted(unreferenced)]

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        base_path = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(build_schema(table.schema, write_id=TEXT))
        paths = [f"{base_path}/{folder}" for folder in folders]
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .select(table.schema.names)
        )

    def _swap(
        self, table: Table, old_folders: list[str], df: DataFrame, generation: int
    ) -> None:
        write_id = f"g{generation}-{uuid4().hex}"
        new_folders = self._write(table, df, write_id)
        if not new_folders and not self.has(table):
            self._write_schema(table, write_id)
        self._folders[table.name] = sorted(
            {*self._folders_of(table), *new_folders}.difference(old_folders)
        )

    def _write_schema(self, table: Table, write_id: str) -> None:
        """Write a zero-row Parquet file so that SQL can infer the schema of an empty table."""
        segments = [f"{column}={NULL_PARTITION}" for column in table.partition_by]
        path = "/".join([self.path, table.name, *segments, f"write_id={write_id}"])
        create_empty_df(self.spark, table.schema).drop(
            *table.partition_by
        ).write.parquet(path)

    def _write(self, table: Table, df: DataFrame, write_id: str) -> list[str]:
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in table.schema]
        )
        output_df = _rebalance_for_write(typed_df, table.partition_by).withColumn(
            "write_id", lit(write_id)
        )
        writer = output_df.write.mode("append").partitionBy(
            *table.partition_by, "write_id"
        )
        writer.parquet(f"{self.path}/{table.name}")
        return self._list(table, write_id)

    def _list(self, table: Table, write_id: str) -> list[str]:
        segments = [f"{column}=*" for column in table.partition_by] + [
            f"write_id={write_id}"
        ]
        return SharedPath(self.spark, f"{self.path}/{table.name}").glob(
            "/".join(segments)
        )

    def _folders_of(
        self, table: Table, dates: Collection[date | None] | None = None
    ) -> list[str]:
        folders = self._folders.get(table.name, [])
        if dates is None:
            return folders
        date_partitions = {
            f"{table.partition_by[0]}={day or NULL_PARTITION}" for day in dates
        }
        return [folder for folder in folders if folder.split("/")[0] in date_partitions]

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:012d}.json")


def _rebalance_for_write(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rebalance rows to avoid small files without sending a large partition to a single task.

    The rebalance hint coalesces small partitions and splits large ones, but it uses compressed
    size and so misses skew from many near-identical rows. Salting distributes those as well.
    """
    if not partition_by:
        return df.hint("rebalance")
    salted_df = df.withColumn("_salt", spark_partition_id() % WRITE_SALT_BUCKETS)
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")
