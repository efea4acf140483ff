"""Streaming job that maintains the latest competitor prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from pricedesk.loads.scrapes import READING_COLUMNS, has_valid_price, winning_readings
from pricedesk.operators.ranking import top_n_per_group
from pricedesk.plans.competitors.pages import PAGE_KEY
from pricedesk.sources.key_filters import hash_bucket
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import stream_source
from pricedesk.sources.schemas import SCHEMAS
from pricedesk.sources.scratch import get_scratch_dir
from pricedesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def board_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the state table holding the selected readings for each page's two latest days.

    Older days are not stored because they can no longer affect the result.
    """
    path = f"{output_dir}/price_board"
    key_columns = ["product_link", "site"]
    return KeyedTable(
        spark,
        path,
        key_columns,
        SCHEMAS["competitor_scrapes"],
        hash_bucket(key_columns[0]),
    )


def two_latest_days(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and keep each page's two latest days, as stored in ``board_table``."""
    return top_n_per_group(
        winning_readings(readings), PAGE_KEY, [desc("effective_day")], 2, "recency"
    )


def build_latest_prices(latest_readings: DataFrame) -> DataFrame:
    """Return one row per page with its latest prices and the previously observed day and price."""
    reading = struct("effective_day", *READING_COLUMNS)
    previous_reading = when(count("*") > 1, F.min(reading))
    return (
        latest_readings.groupBy(*PAGE_KEY)
        .agg(F.max(reading).alias("newest"), previous_reading.alias("older"))
        .select(
            *PAGE_KEY,
            "newest.effective_day",
            "newest.regular_price",
            "newest.current_price",
            "newest.card_price",
            col("older.effective_day").alias("previous_day"),
            col("older.current_price").alias("previous_price"),
        )
    )


def stream_latest_competitor_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the latest and previous price for each competitor page."""
    state_table = board_table(spark, output_dir or get_scratch_dir(spark))
    source_stream = stream_source(
        spark, data_dir, "competitor_scrapes", pace.files_per_batch
    )

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        state_table.merge(batch, two_latest_days, batch_id)

    run_stream(
        source_stream.where(has_valid_price()), apply_batch, state_table.path, pace
    )
    return build_latest_prices(state_table.read())
