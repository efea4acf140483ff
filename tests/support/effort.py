"""Helpers for inspecting query plans and measuring a job's I/O."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the plan of every Parquet write in the block, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def rows_written(folder: Path) -> Iterator[Counter]:
    """Count rows written under ``folder`` by table and partition. Counts are populated on exit."""
    existing_files = set(folder.rglob("*.parquet"))
    row_counts = Counter()
    yield row_counts
    for file in set(folder.rglob("*.parquet")) - existing_files:
        table = file.parents[3].name
        partition = file.parent.name.removeprefix("part=")
        row_counts[table, partition] += pq.read_metadata(file).num_rows


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its scans output. Adaptive execution must be off."""
    return _sum_scan_metric(df, "numOutputRows")


def count_scanned_files(df: DataFrame) -> int:
    """Execute ``df`` and count the files it scans. Adaptive execution must be off."""
    return _sum_scan_metric(df, "numFiles")


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written. Adaptive execution must be off."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def corrupt_files(paths: Iterable[Path]) -> int:
    """Zero out files, preserving size and mtime, so tests can verify they are never read."""
    paths = list(paths)
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    return len(paths)


def _sum_scan_metric(df: DataFrame, metric: str) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())
    )
