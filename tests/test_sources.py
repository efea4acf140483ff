from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from pricedesk import Settings, Sources
from pricedesk.concurrency import run_concurrently
from pricedesk.settings import Competitor
from pricedesk.sources import store, stored_table
from pricedesk.sources.files import create_text, read_text
from pricedesk.sources.reader import read_source, stream_source
from pricedesk.sources.schemas import SchemaError
from pricedesk.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from pricedesk.sources.store import VersionedStore
from pricedesk.sources.stored_table import StoredTable
from tests.support.compare import sorted_rows
from tests.support.failures import Stopped
from tests.support.tables import make_order_line


@pytest.mark.parametrize("read", [read_source, stream_source])
def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path, read):
    invalid_df = spark.sql("SELECT '1' AS leader_id, 'oro' AS tier")
    invalid_df.write.parquet(f"{tmp_path}/leader_tiers.parquet")
    with pytest.raises(SchemaError) as exc_info:
        read(spark, str(tmp_path), "leader_tiers")
    assert str(exc_info.value) == (
        "source 'leader_tiers': column 'leader_id' is string, expected bigint; "
        "column 'calendar_month' (date) is missing"
    )


def test_catalog_sources_allow_extra_and_reordered_columns(spark):
    tiers = spark.sql(
        "SELECT 'oro' tier, 0 extra, DATE '2022-01-01' calendar_month, 1L leader_id"
    )
    tiers.createOrReplaceGlobalTempView("leader_tiers")
    sources = Sources.from_catalog(spark, "global_temp")
    assert sorted_rows(sources.leader_tiers) == [(1, date(2022, 1, 1), "oro")]
    tiers.createOrReplaceTempView("raw_leader_tiers_v2")
    assert read_source(spark, "catalog:raw_{}_v2", "leader_tiers").count() == 1


def test_arrived_before_excludes_rows_loaded_at_midnight_cutoff(spark, folder_with):
    lines = [
        make_order_line("early", "2022-01-01", 1, 1, loaded_at="2022-01-09 23:59:59"),
        make_order_line("late", "2022-01-01", 1, 1, loaded_at="2022-01-10 00:00:00"),
    ]
    sources = Sources.from_folder(spark, folder_with(order_lines=lines))
    assert sorted_rows(
        sources.arrived_before(date(2022, 1, 10)).order_lines, "sku"
    ) == [("early",)]


def test_search_window_ends_day_before_run_date():
    window = Settings(run_date=date(2024, 1, 31)).search_window
    assert window == (date(2023, 12, 31), date(2024, 1, 30))


@pytest.mark.parametrize(
    "wrong",
    [
        {"input_start": date(2023, 1, 1)},
        {"input_end": date(2020, 1, 1)},
        {"search_days": 0},
        {"demand_cut": 80},
        {"price_kinds": ("current", "bulk")},
        {"competitors": ()},
        {"competitors": (Competitor("a", "x"), Competitor("A", "y"))},
        {"competitors": (Competitor("A"), Competitor("B"))},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    assert unscoped_df.count() == 3


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), "id bigint", partition_by=col("id") % 2)


def ids(df) -> list[int]:
    return [row[0] for row in sorted_rows(df)]


def test_unwritten_table_reads_as_empty_if_schema_is_known(spark, table):
    assert not table.exists()
    assert ids(table.read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path).read()


def test_rejects_table_path_with_glob_characters(spark):
    with pytest.raises(ValueError, match="path"):
        StoredTable(spark, "tables [old]/prices")


def sum_by_key(df):
    return df.groupBy("key").agg(F.sum("total").alias("total"))


def test_transaction_commits_tables_and_notes_atomically(spark, tmp_path):
    def open_store() -> tuple[VersionedStore, list[StoredTable]]:
        shared_store = VersionedStore(spark, str(tmp_path))
        return shared_store, [
            StoredTable(spark, f"{tmp_path}/{name}", store=shared_store)
            for name in "ab"
        ]

    def read_committed_state() -> tuple:
        reader, tables = open_store()
        return reader.manifest().notes, *(ids(table.read()) for table in tables)

    writer, (table_a, table_b) = open_store()
    with writer.transaction() as manifest:
        table_a.replace(spark.range(1))
        table_b.replace(table_a.read())
        manifest.notes["run"] = 1
    with pytest.raises(Stopped), writer.transaction() as manifest:
        table_a.append(spark.range(5, 6))
        manifest.notes["run"] = 2
        assert (ids(table_a.read()), ids(table_a.last_written())) == ([0, 5], [5])
        assert read_committed_state() == ({"run": 1}, [0], [0])
        raise Stopped
    assert read_committed_state() == ({"run": 1}, [0], [0])
    assert ids(table_a.read()) == [0]


def test_writer_deletes_only_its_own_obsolete_files(spark, table, monkeypatch):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 1)
    StoredTable(spark, table.path, "id bigint").replace(spark.range(100, 101))
    for row_id in range(4):
        table.replace(spark.range(row_id, row_id + 1))
    assert ids(table.read()) == [3]
    assert ids(spark.read.parquet(*table.obsolete_folders())) == [2, 100]
    for subdir in ("data", "versions"):
        assert len(list(Path(table.path, subdir).glob("[!.]*"))) == 3


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(10, 11))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10])


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))
    failing_column = (
        when(col("id") < 50, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(spark.range(100).select(failing_column))
    assert ids(table.read()) == [0, 1]


def test_append_compacts_fragmented_partition(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_LEVEL", 2)
    for row_id in range(0, 10, 2):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(table.read()) == [0, 2, 4, 6, 8]
    assert len(table.read().inputFiles()) <= 2


def test_version_cannot_be_committed_twice(spark, tmp_path):
    path = f"{tmp_path}/1.json"
    create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        create_text(spark, path, "second")
    assert read_text(spark, path) == "first"
