"""Batch and streaming readers for the source tables, with schema validation.

A job's ``data_dir`` is either a directory or ``catalog:<database>`` for a database in the Spark
catalog. Custom table names can be given as a pattern, such as ``catalog:lake.raw_{}_v2``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, to_variant_object, try_variant_get
from pyspark.sql.types import StructType

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import start_of_day
from pricedesk.sources import files
from pricedesk.sources.schemas import (
    ARRIVAL_COLUMNS,
    DAY_COLUMNS,
    SCHEMAS,
    validate_schema,
)

CATALOG_PREFIX = "catalog:"


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source's declared columns, plus its business date partition column if present."""
    return _conform_to_schema(name, _as_stored(spark, data_dir, name))


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a stream of incoming files, with its declared schema."""
    stored_schema = _as_stored(spark, data_dir, name).schema
    validate_schema(name, stored_schema)
    # By default, Spark skips late files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if data_dir.startswith(CATALOG_PREFIX):
        stream_df = reader.table(_catalog_table_name(data_dir, name))
    else:
        # The file source requires a literal path to be a directory, but a glob can match one file.
        path = source_path(data_dir, name)
        pattern = (
            path
            if files.is_directory(spark, path)
            else source_path(data_dir, "{" + name + "}")
        )
        stream_df = reader.schema(stored_schema).parquet(pattern)
    return cast_to_source_schema(name, _conform_to_schema(name, stream_df))


def cast_to_source_schema(name: str, df: DataFrame) -> DataFrame:
    """Select a source's declared columns, serializing VARIANT values to JSON strings."""
    json_columns = {
        column: to_json(column) for column, dtype in df.dtypes if dtype == "variant"
    }
    return df.withColumns(json_columns).select(*SCHEMAS[name].names)


def register_source_overrides(
    spark: SparkSession, data_dir: str, **tables: DataFrame
) -> str:
    """Register the sources as temp views, with ``tables`` overriding those of the same name.

    Returns a session-scoped ``data_dir`` to run any batch job on stored, cleaned or what-if tables.
    """
    prefix = f"overlay_{uuid4().hex}_"
    for name in SCHEMAS:
        if name in tables:
            tables[name].createTempView(prefix + name)
        elif _source_exists(spark, data_dir, name):
            _as_stored(spark, data_dir, name).createTempView(prefix + name)
    return f"{CATALOG_PREFIX}{prefix}{{}}"


class Sources:
    """A run's source tables, exposed as attributes and loaded and validated on first access."""

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = load

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"'{name}' is not a source table")
        df = self._load(name)
        setattr(self, name, df)
        return df

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read sources from ``<data_dir>/<name>.parquet``, or from a ``catalog:`` location."""
        return cls(spark, lambda name: read_source(spark, data_dir, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read sources from the tables or views of a database in the Spark catalog."""
        return cls.from_folder(spark, CATALOG_PREFIX + database)

    def require(self, *names: str) -> None:
        """Eagerly load and validate the named sources in parallel, so that a job fails fast."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy with some sources overridden, e.g. by cleaned or what-if tables."""
        overrides = {name: _conform_to_schema(name, df) for name, df in tables.items()}
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else getattr(self, name),
        )

    def without_costs(self) -> Sources:
        """Return a copy with empty ``cost_changes``, so Spark optimizes away the cost lookup."""
        return self.replace(
            cost_changes=empty_table(self.spark, SCHEMAS["cost_changes"])
        )

    def arrived_before(self, day: date) -> Sources:
        """Return sources as of the start of ``day``. Those without arrival times are unfiltered."""

        def load(name: str) -> DataFrame:
            df = getattr(self, name)
            if name not in ARRIVAL_COLUMNS:
                return df
            return df.where(col(ARRIVAL_COLUMNS[name]) < start_of_day(day))

        return Sources(self.spark, load)


def _catalog_table_name(data_dir: str, name: str) -> str:
    pattern = data_dir.removeprefix(CATALOG_PREFIX)
    return pattern.replace("{}", name) if "{}" in pattern else f"{pattern}.{name}"


def _source_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(_catalog_table_name(data_dir, name))
    return bool(files.glob_paths(spark, source_path(data_dir, name)))


def _as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(_catalog_table_name(data_dir, name))
    return spark.read.parquet(source_path(data_dir, name))


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns, with event params as string or VARIANT and typed cart items."""
    validate_schema(name, df.schema)
    declared_schema = SCHEMAS[name]
    dtypes = dict(df.dtypes)
    columns: dict[str, Column | str] = {
        column: column for column in declared_schema.names
    }
    if dtypes.get(day_column := DAY_COLUMNS.get(name)) == "date":
        columns[day_column] = day_column
    if "event_params" in columns and dtypes["event_params"] not in (
        "string",
        "variant",
    ):
        columns["event_params"] = to_variant_object("event_params").alias(
            "event_params"
        )
    if "cart_items" in columns and dtypes["cart_items"] == "variant":
        items_type = declared_schema["cart_items"].dataType.simpleString()
        columns["cart_items"] = try_variant_get("cart_items", "$", items_type).alias(
            "cart_items"
        )
    return df.select(*columns.values())
