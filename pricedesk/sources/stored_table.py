"""A partitioned Parquet table with atomic commits."""

from collections.abc import Collection, Sequence
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from pricedesk.sources import files
from pricedesk.sources.key_filters import (
    KEY_HASH_COLUMN,
    key_pushdown_filter,
    key_hash,
    bloom_filter_options,
)
from pricedesk.sources.reader import empty_table
from pricedesk.sources.store import TableSnapshot, VersionedStore

PARTITION_COLUMN = "part"

# Once a partition has this many directories at one compaction level, they are compacted into one.
# Write amplification is therefore logarithmic in the number of writes.
FOLDERS_PER_LEVEL = 8

# Maximum number of write tasks per sorted partition, unless Spark splits a large one further.
_WRITERS_PER_PARTITION = 8

PartitionDirs = Sequence[Sequence[str]]


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Args:
        schema: The schema that rows are cast to on write. If omitted, rows are stored as is,
            and the table cannot be read before its first write.
        partition_by: A non-null date or numeric expression of bounded cardinality, such as a
            row's day. Its string value names the partition. Defaults to a single partition.
        sort_by: Columns to sort files by. The first is the lookup key; see ``around``.
        rebalance: Whether to shuffle unsorted rows into evenly sized files. Can be disabled when
            there are few partitions and every task holds a sizable share of each.
        store: The store containing ``path``, if the table is committed together with others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        store: VersionedStore | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = (
            lit("all") if partition_by is None else partition_by.cast("string")
        )
        self.sort_by = sort_by
        self.rebalance = rebalance
        self.store = store or VersionedStore(spark, path)
        self._data = f"{path}/data".removeprefix(f"{self.store.path}/")

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._listing().schema is not None

    def last_change_id(self) -> str | None:
        """Return the latest commit's change ID, so a restarted writer can skip committed work."""
        return self.store.manifest().change_id

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self._listing().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        snapshot = self._listing()
        return self._visible(self._read(snapshot, snapshot.listed(partitions)))

    def read_by_day(self, day: str) -> DataFrame:
        """Read a table partitioned by day, so that filters on column ``day`` prune partitions."""
        snapshot = self._listing()
        rows = self._scan(snapshot, snapshot.listed(), with_day=True)
        return self._visible(
            rows.withColumn(day, col(PARTITION_COLUMN)).drop(PARTITION_COLUMN)
        )

    def around(self, rows: DataFrame, in_any_partition: bool = False) -> DataFrame:
        """Read a small superset of the stored rows matching ``rows`` on partition and lookup key.

        The hashes and min/max range of the first sort column are pushed down to the scan, so the
        number of rows read scales with the batch rather than the table.
        """
        key = self.sort_by[0]
        agg_exprs = collect_set(self.partition), F.min(key), F.max(key)
        partitions, min_key, max_key = rows.agg(*agg_exprs).first()
        predicate = key_pushdown_filter(rows, key) & col(key).between(min_key, max_key)
        snapshot = self._listing()
        partition_dirs = snapshot.listed(None if in_any_partition else partitions)
        return self._visible(self._read(snapshot, partition_dirs, predicate))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose sort key does not already exist in their partition."""
        if not self.partitions():
            return rows
        return rows.join(self.around(rows), list(self.sort_by), "left_anti")

    def last_written(self) -> DataFrame:
        """Read the rows from the latest write, for validation before a transaction commits."""
        snapshot = self._listing()
        return self._visible(
            self._scan(snapshot, self._writes(snapshot, f"0-{snapshot.changes}-"))
        )

    def replace(
        self, rows: DataFrame, change_id: str | None = None, dealt: bool = False
    ) -> None:
        """Overwrite the whole table with ``rows``.

        Set ``dealt`` to skip the shuffle when rows are already evenly partitioned by key.
        """
        with self.store.transaction(change_id):
            self._write(
                self._as_stored(rows), replaced=self._listing().listed(), dealt=dealt
            )

    def append(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Compact earlier writes where needed, then append ``rows``."""
        with self.store.transaction(change_id):
            self._compact()
            self._write(self._as_stored(rows))

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop whole partitions as a metadata-only operation."""
        with self.store.transaction():
            for name in partitions:
                self._listing().folders.pop(name, None)

    def obsolete_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for cleanup between runs."""
        active = set().union(*self._listing().listed())
        all_dirs = files.glob_paths(
            self.spark, f"{self.path}/data/*/{PARTITION_COLUMN}=*"
        )
        return [
            path
            for path in all_dirs
            if path[path.rindex(f"{self._data}/") :] not in active
        ]

    def _listing(self) -> TableSnapshot:
        return self.store.manifest().tables.get(self._data, TableSnapshot())

    def _writes(self, snapshot: TableSnapshot, write_prefix: str) -> PartitionDirs:
        """Filter each partition's directories by write name prefix (``<level>-<change>-...``)."""
        prefix = f"{self._data}/write={write_prefix}"
        return [
            [path for path in dirs if path.startswith(prefix)]
            for dirs in snapshot.listed()
        ]

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return self._hashed(rows if self.schema is None else rows.to(self.schema))

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(KEY_HASH_COLUMN, key_hash(self.sort_by[0]))
            if self.sort_by
            else rows
        )

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop(KEY_HASH_COLUMN)

    def _read(
        self,
        snapshot: TableSnapshot,
        partition_dirs: PartitionDirs,
        predicate: Column | None = None,
    ) -> DataFrame:
        rows = self._scan(snapshot, partition_dirs)
        return rows if predicate is None else rows.where(predicate)

    def _scan(
        self,
        snapshot: TableSnapshot,
        partition_dirs: PartitionDirs,
        with_day: bool = False,
    ) -> DataFrame:
        if snapshot.schema is not None:
            schema = StructType.fromDDL(snapshot.schema)
        elif self.schema is not None:
            schema = self._as_stored(empty_table(self.spark, self.schema)).schema
        else:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        reader = self.spark.read
        if with_day:
            schema = StructType(list(schema)).add(PARTITION_COLUMN, "date")
            reader = reader.option("basePath", f"{self.path}/data")
        paths = [
            f"{self.store.path}/{path}" for dirs in partition_dirs for path in dirs
        ]
        if not paths:
            return empty_table(self.spark, schema)
        rows = reader.schema(schema).parquet(*paths)
        return rows.select(schema.names) if with_day else rows

    def _compact(self) -> None:
        for level in count():
            snapshot = self._listing()
            level_dirs = self._writes(snapshot, f"{level}-")
            to_compact = [dirs for dirs in level_dirs if len(dirs) >= FOLDERS_PER_LEVEL]
            if not to_compact:
                return
            self._write(
                self._gathered(self._read(snapshot, to_compact)), to_compact, level + 1
            )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows

    def _dealt_to_writers(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each task writes few files and rows sharing a key are co-located."""
        if not self.sort_by:
            return rows.hint("rebalance", PARTITION_COLUMN) if self.rebalance else rows
        if self.spark.conf.get("spark.sql.adaptive.enabled") == "false":
            return rows.repartition(PARTITION_COLUMN, KEY_HASH_COLUMN)
        bucketed_df = rows.withColumn(
            "_writer", pmod(KEY_HASH_COLUMN, lit(_WRITERS_PER_PARTITION))
        )
        return bucketed_df.hint("rebalance", PARTITION_COLUMN, "_writer").drop(
            "_writer"
        )

    def _write(
        self,
        rows: DataFrame,
        replaced: PartitionDirs = (),
        level: int = 0,
        dealt: bool = False,
    ) -> None:
        """Write new files and register them in the open transaction in place of ``replaced``."""
        base = self._listing()
        write_dir = f"{self._data}/write={level}-{base.changes + 1}-{uuid4().hex}"
        output_df = rows.withColumn(PARTITION_COLUMN, self.partition)
        if not dealt:
            output_df = self._dealt_to_writers(output_df)
        writer = output_df.sortWithinPartitions(
            PARTITION_COLUMN, *self.sort_by
        ).write.partitionBy(PARTITION_COLUMN)
        options = (
            bloom_filter_options(KEY_HASH_COLUMN, self.sort_by[0])
            if self.sort_by
            else {}
        )
        writer.options(**options).parquet(f"{self.store.path}/{write_dir}")

        dropped = set().union(*replaced)
        dirs_by_partition = {
            name: [d for d in dirs if d not in dropped]
            for name, dirs in base.folders.items()
        }
        for path in files.glob_paths(
            self.spark, f"{self.store.path}/{write_dir}/{PARTITION_COLUMN}=*"
        ):
            name = path.rpartition("=")[2]
            dirs_by_partition.setdefault(name, []).append(
                f"{write_dir}/{PARTITION_COLUMN}={name}"
            )
            self.store.written_here.add(dirs_by_partition[name][-1])
        active_dirs = {name: dirs for name, dirs in dirs_by_partition.items() if dirs}
        snapshot = TableSnapshot(
            rows.schema.simpleString(), active_dirs, base.changes + 1
        )
        self.store.manifest().tables[self._data] = snapshot
