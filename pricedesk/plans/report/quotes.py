"""Batch price lookups against the published report, for any number of products and days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lead,
    least,
    sequence,
    to_date,
)

from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.matrix import competitor_column, competitor_columns
from pricedesk.plans.report.publish import get_or_build_report
from pricedesk.plans.report.stored import StoredReport
from pricedesk.plans.sales.lines import RETAIL
from pricedesk.plans.search.events import (
    cart_additions,
    filter_to_search_window,
    is_event,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import read_source
from pricedesk.sources.scratch import materialize

# Number of days after a sale for which its prices can still be quoted.
QUOTE_LOOKBACK_DAYS = 7

_VALUE_TYPE = "decimal(28,5)"


def with_quotes(
    requests: DataFrame, report: StoredReport, settings: Settings
) -> DataFrame:
    """Add prices from the latest retail sale of each row's ``sku`` on or before ``quote_day``.

    Adds the sale's ``order_day`` and that day's minimum ``own_price`` and current competitor
    prices. These are null if there is no sale within ``QUOTE_LOOKBACK_DAYS``. ``requests`` is read
    twice and can be any size. The report scan is pruned to the relevant months and to the row
    groups containing the requested products.
    """
    order_day = col("order_day")
    quote_day = col("quote_day")
    bounds = requests.select(
        "sku",
        explode(array(quote_day - QUOTE_LOOKBACK_DAYS, quote_day)).alias("order_day"),
    )
    price_columns = competitor_columns("price", settings, ["current"])
    next_sale_day = lead(order_day).over(Window.partitionBy("sku").orderBy(order_day))
    quotes = (
        report.around(bounds)
        .where((col("customer_cluster") == RETAIL) & (col("is_pack") == 0))
        .where((col("units") > 0) & (col("unit_price") > 0))
        .groupBy("sku", order_day)
        .agg(
            F.min("unit_price").alias("own_price"),
            *(F.min(name).alias(name) for name in price_columns),
        )
        .withColumn(
            "quote_day", least(next_sale_day - 1, order_day + QUOTE_LOOKBACK_DAYS)
        )
        .withColumn("quote_day", explode(sequence(order_day, quote_day)))
    )
    return look_up(requests, quotes, ["sku", "quote_day"])


def cart_items(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the total ``quantity`` added to the cart per session, ``quote_day`` and ``sku``."""
    cart_events = filter_to_search_window(events, settings).where(
        is_event("add_to_cart")
    )
    return (
        cart_additions(cart_events.dropDuplicates(["event_id"]))
        .where(isnotnull("session_id") & isnotnull("sku") & (col("quantity") > 0))
        .groupBy("session_id", to_date("event_ts").alias("quote_day"), "sku")
        .agg(F.sum("quantity").alias("quantity"))
    )


def compute_cart_values(quoted_items: DataFrame, settings: Settings) -> DataFrame:
    """Compute each cart's value at our prices and its gap to each competitor (ours minus theirs)."""
    quantity = col("quantity")
    own_price = col("own_price")
    competitor_prices = {
        code.lower(): col(competitor_column(code, "current", "price"))
        for code in settings.competitor_codes
    }
    gaps = {
        f"{code}_gap": quantity * (own_price - price)
        for code, price in competitor_prices.items()
    }
    return quoted_items.groupBy("session_id", col("quote_day").alias("cart_day")).agg(
        count("*").alias("item_count"),
        count(own_price).alias("quoted_items"),
        *(
            count(price).alias(f"{code}_items")
            for code, price in competitor_prices.items()
        ),
        F.sum(quantity * own_price).cast(_VALUE_TYPE).alias("own_value"),
        *(F.sum(gap).cast(_VALUE_TYPE).alias(name) for name, gap in gaps.items()),
    )


def cart_price_quotes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Price every app cart from the published report and compare it with each competitor."""
    report = get_or_build_report(spark, data_dir, settings, output_dir)
    items = materialize(
        cart_items(read_source(spark, data_dir, "app_events"), settings)
    )
    return compute_cart_values(with_quotes(items, report, settings), settings)
