"""Daily archive tests: no lost or duplicated rows, and no unnecessary partition reads or writes."""

from datetime import date

import pytest

from pricedesk.catalog import JOBS
from pricedesk.cli import parse_command, run_job
from pricedesk.loads.archive import ARCHIVED_TABLES, Archive, daily_source_archive
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import Settings
from pricedesk.sources.reader import (
    cast_to_source_schema,
    register_source_overrides,
    read_source,
)
from tests.support.compare import assert_tables_equal, simplified_rows, sorted_rows
from tests.support.effort import (
    count_scanned_files,
    get_executed_plan,
    rows_written,
    corrupt_files,
)
from tests.support.failures import Stopped, stop_before_commit
from tests.support.tables import append_source_file, make_order_line

STATE_COLUMNS = ("business_day", "row_count", "subject_count", "new_rows", "day_state")


def test_late_arriving_rows_rewrite_only_their_partition_once(
    spark, folder_with, tmp_path
):
    late_line = make_order_line("b", "2022-01-02 23:59", 1, 1, loaded_at="2022-01-10")
    lines = [make_order_line("a", f"2022-01-{day}", 1, 1) for day in ("01", "02", "10")]
    data_dir = folder_with(order_lines=[*lines, late_line])
    output_dir = str(tmp_path)
    initial_states = simplified_rows(
        daily_source_archive(spark, data_dir, output_dir, date(2022, 1, 10)),
        *STATE_COLUMNS,
    )
    assert initial_states == [
        ("2022-01-01", 1, 1, 1, "new"),
        ("2022-01-02", 1, 1, 1, "new"),
    ]

    append_source_file(data_dir, "order_lines", [late_line])
    with stop_before_commit(1), pytest.raises(Stopped):
        daily_source_archive(spark, data_dir, output_dir)
    assert (
        simplified_rows(Archive(spark, output_dir).day_states(), *STATE_COLUMNS)
        == initial_states
    )
    with rows_written(tmp_path) as row_counts:
        daily_source_archive(spark, data_dir, output_dir)
        states_df = daily_source_archive(spark, data_dir, output_dir)
    assert simplified_rows(states_df, *STATE_COLUMNS) == [
        ("2022-01-01", 1, 1, 0, "unchanged"),
        ("2022-01-02", 3, 2, 2, "reopened"),
        ("2022-01-10", 1, 1, 1, "new"),
    ]
    assert sorted(partition for _, partition in row_counts) == [
        "2022-01-02",
        "2022-01-10",
        "all",
    ]

    # Compact the source into a single file, adding one more duplicate and dropping an old line.
    compacted_dir = folder_with(
        order_lines=[*lines[1:], late_line, late_line, late_line]
    )
    states_df = daily_source_archive(spark, compacted_dir, output_dir)
    assert sorted_rows(states_df, "row_count", "new_rows") == [(1, 0), (1, 0), (4, 1)]


def test_archive_reads_match_source_results_and_prune_partitions(
    spark, configure, messy_dir, tmp_path, capsys
):
    archive = Archive(spark, str(tmp_path))
    for cutoff in (date(2022, 4, 10), None):
        archive.load(messy_dir, cutoff)
    archived_sources = archive.sources()
    for name in ARCHIVED_TABLES:
        archived_df = cast_to_source_schema(name, archived_sources[name])
        source_df = read_source(spark, messy_dir, name)
        assert sorted(map(repr, archived_df.collect())) == sorted(
            map(repr, source_df.collect())
        )

    start, end = date(2022, 4, 1), date(2022, 4, 30)
    april_settings = Settings(
        input_start=start, report_start=start, input_end=end, search_days=30
    )
    all_files = set(tmp_path.glob("archive/*/data/*/part=2*/*.parquet"))
    april_files = {
        file for file in all_files if file.parent.name.startswith("part=2022-04")
    }
    assert corrupt_files(all_files - april_files)
    report_job = JOBS["price_comparison_report"]
    archived_dir = register_source_overrides(spark, messy_dir, **archived_sources)
    expected = report_job(spark, messy_dir, april_settings).toArrow()
    assert expected.num_rows > 0
    assert_tables_equal(
        report_job(spark, archived_dir, april_settings).toArrow(), expected
    )

    command = (
        f"cart_add_lines --data-dir nowhere --archive {tmp_path} --run-date 2022-05-01"
    )
    run_job(spark, parse_command(f"{command} --search-days 30".split()))
    assert "APP" in capsys.readouterr().out

    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df = counted_lines(archived_sources["order_lines"], april_settings)
    assert "PartitionFilters: [isnotnull(part" in get_executed_plan(lines_df)
    assert count_scanned_files(lines_df) == sum(
        "order_lines" in file.parts for file in april_files
    )
