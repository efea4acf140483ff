"""Fault injection helpers that fail a job just before or after it commits a change."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark.sql.streaming import DataStreamWriter

from pricedesk.sources import files


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Fail the ``number``-th commit to any stored table, after its files have been written."""
    commit_counter = count(1)
    original_create_text = files.create_text

    def commit_or_fail(*args) -> None:
        if next(commit_counter) == number:
            raise Stopped
        original_create_text(*args)

    with mock.patch.object(files, "create_text", commit_or_fail):
        yield


@contextmanager
def stop_at_rename(number: int, done: bool) -> Iterator[None]:
    """Fail just after the ``number``-th directory rename if ``done``, otherwise just before it."""
    rename_counter = count(1)
    original_move = files.move

    def move_or_fail(*args) -> None:
        should_fail = next(rename_counter) == number
        if done or not should_fail:
            original_move(*args)
        if should_fail:
            raise Stopped

    with mock.patch.object(files, "move", move_or_fail):
        yield


@contextmanager
def stop_after_batch(number: int) -> Iterator[None]:
    """Fail a stream after micro-batch ``number`` is processed, before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        def process_then_fail(batch_df, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id == number:
                raise Stopped

        return original_foreach_batch(writer, process_then_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
        yield
