"""Command-line interface: ``python -m pricedesk JOB --data-dir DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from pricedesk.catalog import JOBS
from pricedesk.loads.archive import Archive
from pricedesk.loads.events import read_stored_events
from pricedesk.session import build_session
from pricedesk.settings import Competitor, Facility
from pricedesk.sources.constraints import RepeatedKeysError
from pricedesk.sources.reader import CATALOG_PREFIX, register_source_overrides
from pricedesk.sources.schemas import SchemaError
from pricedesk.sources.scratch import scratch_scope

_FORMATS = ("parquet", "orc", "csv", "json")

_HELP = {
    "run_date": "the run's today",
    "input_start": "first order day that is read",
    "report_start": "first day that is reported",
    "search_days": "length of the search window",
    "demand_cut": "share of searches that counts as most searched",
    "exact_shares": "add up searches, not rounded shares; needed for a large assortment",
    "max_variants_per_window": "packs and spellings of a product beyond which histories are split",
    "facilities": "comma-separated NAME:TRACKING_STATE:OFFERS_STATE:APP_ID[:APP_REGION]",
    "home_facility": "the facility that is reported on",
    "input_end": "last order day that is read",
    "country": "our market, as order lines and promotions name it",
    "app_country": "our market, as app events name it",
    "company_id": "our company in the warehouse system",
    "competitors": "comma-separated CODE[:LINK_MARK[:HAND_KEPT_SUFFIX]]",
    "price_kinds": "comma-separated, of regular, current and card; without it all three",
    "sites": "comma-separated competitors to rank against; without it all scraped sites",
    "bucket_dir": "folder that keeps stock and competitor prices in buckets between jobs",
    "arrived_before": "ignore rows that arrived after this day began",
    "statement": "a query on the steps, such as 'SELECT * FROM daily_sku_sales'",
    "old_run_date": "the run date of the older edition",
    "output_dir": "folder of the job's stored tables; without it they go to scratch space",
    "b_card_from_a": "legacy quirk: show competitor A's card price as B's",
    "whole_offer_prices": "legacy quirk: round the shop's regular prices to whole amounts",
    "discounts_from_net_price": "legacy quirk: measure discounts before pack allocation",
    "every": "keep running, with this interval between micro-batches, such as '5 minutes'",
    "files_per_batch": "most source files in one micro-batch",
    "competitor_premium": "how far a price may lie above the cheapest competitor's",
    "min_markup": "least markup on cost",
    "max_step": "largest price change in a week",
    "as_of_run_date": "ignore rows that arrived after the run date began",
    "promo_filter": "ALL, or Yes or No to count only promoted or unpromoted products",
    "first_week": "the Monday of the first forecast week",
    "closest_length": "prefer the name nearest to ours in length, not the longest",
    "sku": "the product to look up",
    "rows": "how many lines to return",
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got '{text}'")
    return key, value


def _parse_facilities(text: str) -> tuple[Facility, ...]:
    entries = (entry.split(":", 4) for entry in text.split(","))
    return tuple(
        Facility(name, tracking_state, offers_state, int(app_id), *region)
        for name, tracking_state, offers_state, app_id, *region in entries
    )


def _parse_competitors(text: str) -> tuple[Competitor, ...]:
    entries = (f"{entry}::".split(":") for entry in text.split(","))
    return tuple(
        Competitor(code, marker or None, suffix) for code, marker, suffix, *_ in entries
    )


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = _HELP[name]
    value_type = getattr(annotation, "__args__", [annotation])[0]
    if value_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    if isinstance(default, tuple):
        converter = {
            Facility: _parse_facilities,
            Competitor: _parse_competitors,
            str: _parse_names,
        }[value_type]
        parser.add_argument(flag, type=converter, default=default, help=help_text)
        return
    converter = date.fromisoformat if value_type is date else value_type
    if name.endswith("run_date"):
        parser.add_argument(flag, type=converter, required=True, help=help_text)
        return
    default_suffix = "" if default is None else f" (default: {default})"
    parser.add_argument(
        flag, type=converter, default=default, help=help_text + default_suffix
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per parameter or dataclass field."""
    parser = argparse.ArgumentParser(
        prog="pricedesk", description="Run a pricing-desk job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data-dir", help="folder of the source tables")
        source_group.add_argument(
            "--database",
            dest="data_dir",
            type=lambda name: CATALOG_PREFIX + name,
            metavar="NAME",
            help="catalog database of the source tables, or a pattern such as lake.raw_{}",
        )
        command.add_argument(
            "--archive", help="read sources that daily_source_archive put here"
        )
        command.add_argument(
            "--events", help="read events that event_payload_catalog put here"
        )
        command.add_argument(
            "--result", help="new folder for the result; else some rows are shown"
        )
        command.add_argument(
            "--format", default="parquet", choices=_FORMATS, help="of the result"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        options = {}
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                options |= {
                    f.name: (f.type, f.default) for f in fields(parameter.default)
                }
            else:
                options[parameter.name] = parameter.annotation, parameter.default
        for option, (annotation, default) in options.items():
            _add_option(command, option, annotation, default)
    return parser


def parse_command(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse options and collect the job's kwargs in ``arguments``. Exit with an error if invalid."""
    parser = build_parser()
    options = parser.parse_args(argv)
    parsed_args, options.arguments = vars(options), {}
    if parsed_args.get("every") and not parsed_args["output_dir"]:
        parser.error(
            "--every needs --output-dir, or the stream could not resume after a stop"
        )
    if "every" in parsed_args and (options.archive or options.events):
        parser.error("a stream follows the raw sources, not --archive or --events")
    for parameter in _get_job_parameters(JOBS[options.job]):
        if not is_dataclass(parameter.default):
            options.arguments[parameter.name] = parsed_args[parameter.name]
            continue
        field_values = {
            field.name: parsed_args[field.name] for field in fields(parameter.default)
        }
        try:
            options.arguments[parameter.name] = replace(
                parameter.default, **field_values
            )
        except ValueError as error:
            parser.error(str(error))
    return options


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, write or show its result, and clean up its intermediate tables."""
    overrides = Archive(spark, options.archive).sources() if options.archive else {}
    if options.events:
        overrides["app_events"] = read_stored_events(spark, options.events)
    data_dir = (
        register_source_overrides(spark, options.data_dir, **overrides)
        if overrides
        else options.data_dir
    )
    with scratch_scope(spark):
        result_df = JOBS[options.job](spark, data_dir, **options.arguments)
        if options.result:
            result_df.write.format(options.format).option("header", True).save(
                options.result
            )
        else:
            result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    options = parse_command(argv)
    with build_session(f"pricedesk {options.job}", dict(options.conf)) as spark:
        try:
            run_job(spark, options)
        except (SchemaError, RepeatedKeysError) as error:
            raise SystemExit(f"pricedesk: error: {error}") from None
