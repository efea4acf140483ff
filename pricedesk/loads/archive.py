"""Incrementally archive source tables, partitioned by business day.

A load writes only to partitions that receive new rows, however late those rows arrive. Jobs that
read the archive scan only the partitions they request.
"""

from datetime import date
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    to_date,
    when,
)

from pricedesk.concurrency import run_concurrently
from pricedesk.sources.arrivals import Arrivals, bookmarks_of, find_arrivals
from pricedesk.sources.reader import cast_to_source_schema
from pricedesk.sources.schemas import ARRIVAL_COLUMNS, DAY_COLUMNS, SCHEMAS
from pricedesk.sources.scratch import get_scratch_dir
from pricedesk.sources.store import VersionedStore
from pricedesk.sources.stored_table import StoredTable

# Maps each archived source to its (business day column, entity key column).
ARCHIVED_TABLES = {
    "order_lines": ("created_at", "sku"),
    "competitor_scrapes": ("effective_day", "product_link"),
    "app_events": ("event_date", "event_id"),
    "supply_stock": ("calendar_date", "sku"),
}

# Stock rows have no arrival timestamp, so the start of their business day is used instead.
_ARCHIVE_ARRIVAL_COLUMNS = {**ARRIVAL_COLUMNS, "supply_stock": "calendar_date"}

_CHANGED_DAYS_SCHEMA = (
    "load_number int, source_table string, business_day date, new_rows bigint"
)


class Archive:
    """The archived ``tables`` under ``output_dir``, and the ``changed_days`` log of every load."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.store = VersionedStore(spark, f"{output_dir}/archive")
        make_table = partial(StoredTable, spark, store=self.store)
        base_path = self.store.path
        self.changed_days = make_table(
            f"{base_path}/changed_days", _CHANGED_DAYS_SCHEMA
        )
        self.tables = {
            name: make_table(f"{base_path}/{name}", SCHEMAS[name], to_date(date_column))
            for name, (date_column, _) in ARCHIVED_TABLES.items()
        }

    def sources(self) -> dict[str, DataFrame]:
        """Read the archived sources, for ``register_source_overrides`` or ``Sources.replace``."""
        with self.store.snapshot():
            read_tasks = (
                partial(t.read_by_day, DAY_COLUMNS[name])
                for name, t in self.tables.items()
            )
            return dict(
                zip(self.tables, run_concurrently(self.spark, *read_tasks), strict=True)
            )

    def load(self, data_dir: str, arrived_before: date | None = None) -> None:
        """Archive rows that arrived since the last load, up to ``arrived_before`` (exclusive).

        All sources and their bookmarks are committed atomically, so a load is safe to interrupt
        and rerun. If a source's files were rewritten, it is compared with the archive row by row
        and only rows beyond the archived copies are added. The archive is append-only.
        """
        bookmarks = self.store.manifest().notes.get("bookmarks", {})
        arrivals = find_arrivals(
            self.spark,
            data_dir,
            list(ARCHIVED_TABLES),
            bookmarks,
            arrived_before,
            _ARCHIVE_ARRIVAL_COLUMNS,
        )
        updated_sources = [
            name for name, source in arrivals.items() if source.new is not None
        ]
        append_tasks = [
            partial(self._file, name, arrivals[name]) for name in updated_sources
        ]
        if not append_tasks:
            return
        with self.store.transaction() as manifest:
            manifest.notes["bookmarks"] = bookmarks_of(arrivals)
            new_row_counts = reduce(
                DataFrame.union, run_concurrently(self.spark, *append_tasks)
            )
            self.changed_days.append(
                new_row_counts.withColumn("load_number", lit(manifest.version + 1))
            )

    def day_states(self) -> DataFrame:
        """Return statistics per source and day, including whether the latest load added rows."""
        with self.store.snapshot() as manifest:
            daily_stats = reduce(
                DataFrame.union, starmap(_compute_daily_stats, self.sources().items())
            )
            latest_changes = self.changed_days.read().where(
                col("load_number") == manifest.version
            )
        new_rows = coalesce("new_rows", lit(0))
        state = when(new_rows == 0, "unchanged").when(
            new_rows == col("row_count"), "new"
        )
        return daily_stats.join(
            latest_changes, ["source_table", "business_day"], "left"
        ).select(
            *daily_stats.drop("last_arrival").columns,
            new_rows.alias("new_rows"),
            "last_arrival",
            state.otherwise("reopened").alias("day_state"),
        )

    def _file(self, name: str, arrivals: Arrivals) -> DataFrame:
        """Append a source's new rows and return the number added per business day."""
        table = self.tables[name]
        rows = cast_to_source_schema(name, arrivals.new)
        if arrivals.rewritten:
            rows = rows.exceptAll(
                table.read(rows.agg(collect_set(table.partition)).first()[0])
            )
        table.append(rows)
        return _group_by_day(name, table.last_written()).agg(
            count("*").alias("new_rows")
        )


def _group_by_day(name: str, rows: DataFrame) -> GroupedData:
    day = to_date(ARCHIVED_TABLES[name][0])
    return rows.groupBy(lit(name).alias("source_table"), day.alias("business_day"))


def _compute_daily_stats(name: str, rows: DataFrame) -> DataFrame:
    return _group_by_day(name, rows).agg(
        count("*").alias("row_count"),
        count_distinct(ARCHIVED_TABLES[name][1]).alias("subject_count"),
        F.max(_ARCHIVE_ARRIVAL_COLUMNS[name])
        .cast("timestamp_ntz")
        .alias("last_arrival"),
    )


def daily_source_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrived_before: date | None = None,
) -> DataFrame:
    """Archive new source rows by business day and report which days are new or reopened."""
    archive = Archive(spark, output_dir or get_scratch_dir(spark))
    archive.load(data_dir, arrived_before)
    return archive.day_states()
