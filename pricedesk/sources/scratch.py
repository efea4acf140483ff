"""Materialization of intermediate results to the cluster's shared storage.

A materialized table truncates lineage, survives executor loss, and gives the optimizer an accurate
size for planning broadcast joins. Each Spark application keeps all of its scratch data under
``<spark.checkpoint.dir>/pricedesk/<application id>``, which can be deleted once it has ended.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from pricedesk.sources import files

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")
_defining_views: ContextVar[bool] = ContextVar("defining_views", default=False)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may do without."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="pricedesk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def get_scratch_dir(spark: SparkSession, name: str | None = None) -> str:
    """Return a path in this application's scratch directory, with a unique name by default."""
    scratch_root = (
        f"{get_checkpoint_dir(spark)}/pricedesk/{spark.sparkContext.applicationId}"
    )
    return f"{scratch_root}/{name or uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and return a DataFrame that reads them back."""
    if is_defining_views():
        return rows
    spark = rows.sparkSession
    path = get_scratch_dir(spark)
    rows.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``where``, in a single pass."""
    if is_defining_views():
        return rows, (rows if where is None else rows.where(where)).count()
    observation = Observation()
    count_expr = count("*") if where is None else count_if(where)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` wrote inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            files.remove(spark, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query inside the block finishes.

    Otherwise they stay on disk until garbage collection runs on the driver.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def as_views() -> Iterator[None]:
    """Make ``materialize`` a no-op inside the block, so that query plans start at the sources."""
    token = _defining_views.set(True)
    try:
        yield
    finally:
        _defining_views.reset(token)


def is_defining_views() -> bool:
    """Return whether the caller is inside an ``as_views`` block."""
    return _defining_views.get()


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    caller_context = copy_context()
    with scratch_scope(spark):
        return caller_context.run(materialize, build())
