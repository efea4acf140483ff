import pytest

from pricedesk.catalog import JOBS
from pricedesk.cli import build_parser, parse_command, run_job
from pricedesk.settings import Facility
from tests.support.compare import sorted_rows
from tests.support.tables import make_cost_change, make_order_line


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0
        assert "--data-dir" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("wrong", "message"),
    [
        ("cart_add_lines --run-date 2022-01-01 --conf nonsense", "KEY=VALUE"),
        ("cart_add_lines --run-date 2022-01-01 --search-days 0", "at least 1"),
        (
            "cart_add_lines --run-date 2022-01-01 --facilities CUSCO:C:C:1",
            "home_facility must",
        ),
        ("cart_add_lines", "required: --run-date"),
        ("report_restatements --run-date 2022-01-01", "required: --old-run-date"),
        ("stream_app_visits --every 1h", "needs --output-dir"),
    ],
)
def test_rejects_invalid_options_before_spark_starts(capsys, wrong, message):
    with pytest.raises(SystemExit):
        parse_command(f"{wrong} --data-dir anywhere".split())
    assert message in capsys.readouterr().err


def test_parses_database_source_and_custom_facilities():
    command = (
        "facility_price_gap --database lake --run-date 2022-01-01 --home-facility CUSCO"
    )
    options = parse_command(
        f"{command} --facilities CUSCO:C:CU:1,PUNO:P:PU:2:Puno".split()
    )
    assert options.data_dir == "catalog:lake"
    assert options.arguments["settings"].facilities[1] == Facility(
        "PUNO", "P", "PU", 2, "Puno"
    )


def test_passes_options_to_job_and_writes_result(spark, folder_with, tmp_path):
    data_dir = folder_with(cost_changes=[make_cost_change("a", "2022-01-01", 4)])
    result_dir = f"{tmp_path}/result"
    command = f"cost_validity_intervals --data-dir {data_dir} --run-date 2023-02-03"
    run_job(
        spark, parse_command(f"{command} --result {result_dir} --format csv".split())
    )
    assert sorted_rows(spark.read.csv(result_dir, header=True), "sku", "valid_to") == [
        ("a", "2023-02-03")
    ]


def test_prints_rows_when_result_dir_is_omitted(spark, folder_with, capsys):
    data_dir = folder_with(
        order_lines=[make_order_line("shown", "2022-01-01", 1, 1)] * 3
    )
    command = f"order_lines_preview --data-dir {data_dir} --rows 2"
    run_job(spark, parse_command(command.split()))
    assert capsys.readouterr().out.count("shown") == 2
