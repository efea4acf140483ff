"""Tests for accessing the report's steps and business rules through Spark SQL."""

import pytest
from pricedesk.plans.report.steps import STEPS, report_steps_in_sql
from tests.support.compare import simplified_rows, sorted_rows
from tests.support.tables import append_source_file, make_order_line


def test_view_reflects_new_source_files_after_refresh(spark, folder_with):
    data_dir = folder_with(order_lines=[make_order_line("a", "2022-01-01", 2, 5)])
    statement = "SELECT sku, div0(revenue, units) AS price FROM daily_sku_sales"
    assert simplified_rows(
        report_steps_in_sql(spark, data_dir, statement=statement)
    ) == [("a", 2.5)]
    append_source_file(
        data_dir, "order_lines", [make_order_line("b", "2022-01-01", 0, 5)]
    )
    spark.sql("REFRESH TABLE daily_sku_sales")
    assert simplified_rows(spark.sql(statement)) == [("a", 2.5), ("b", 0)]


def test_empty_steps_report_zero_metrics(spark, folder_with):
    step_metrics = sorted_rows(report_steps_in_sql(spark, folder_with()))
    assert step_metrics == [
        (name, 0, 0, pytest.approx(0), 0, 0) for name in sorted(STEPS)
    ]
