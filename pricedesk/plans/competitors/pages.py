"""Price history of competitor pages.

Scrapes are aggregated to one row per page and day before applying window functions, so window
partition size is bounded by the number of days regardless of scrape frequency.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from pricedesk.functions.dates import week_start
from pricedesk.functions.money import ratio
from pricedesk.operators.joins import look_up
from pricedesk.operators.totals import compute_exact_medians
from pricedesk.settings import DEFAULT_SETTINGS, PRICE_TYPES, Settings
from pricedesk.sources.reader import read_source
from pricedesk.sources.scratch import materialize

PAGE_KEY = ["site", "product_link"]

# How long a price is assumed to remain valid without a new observation.
MAX_FORWARD_FILL_DAYS = 7

# A price that differs from its page's median by more than this factor is an outlier.
OUTLIER_FACTOR = 2


def get_observed_prices(scrapes: DataFrame) -> DataFrame:
    """Return the highest positive current price per page and day."""
    return (
        scrapes.where(col("current_price") > 0)
        .groupBy(*PAGE_KEY, "effective_day")
        .agg(F.max("current_price").alias("current_price"))
    )


def detect_price_changes(scrapes: DataFrame) -> DataFrame:
    """Return the days on which a page's price differs from its previous observation."""
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("effective_day")
    previous_price = col("previous_price")
    new_price = col("new_price")
    # Drop each page's first observation last: the first change needs it to compute days_held.
    return (
        get_observed_prices(scrapes)
        .select(
            *PAGE_KEY,
            "effective_day",
            lag("effective_day").over(page_window).alias("previous_day"),
            lag("current_price").over(page_window).alias("previous_price"),
            col("current_price").alias("new_price"),
        )
        .where(~new_price.eqNullSafe(previous_price))
        .withColumn("change_rate", ratio(new_price - previous_price, previous_price))
        .withColumn(
            "days_held",
            datediff("effective_day", lag("effective_day").over(page_window)),
        )
        .where(previous_price.isNotNull())
    )


def forward_fill_prices(scrapes: DataFrame, run_date: date) -> DataFrame:
    """Forward-fill each price until the next one, for at most ``MAX_FORWARD_FILL_DAYS`` days."""
    day = col("effective_day")
    next_day = lead(day).over(Window.partitionBy(*PAGE_KEY).orderBy(day))
    return (
        get_observed_prices(scrapes.where(day <= run_date))
        .withColumn(
            "last_day", least(next_day - 1, day + MAX_FORWARD_FILL_DAYS, lit(run_date))
        )
        .withColumn("age_days", explode(sequence(lit(0), datediff("last_day", day))))
        .select(
            *PAGE_KEY,
            (day + col("age_days")).alias("price_day"),
            day.alias("observed_day"),
            "current_price",
            "age_days",
        )
    )


def compute_discount_depth(scrapes: DataFrame) -> DataFrame:
    """Compute discounted page-day counts and mean and median discount depth per site and week."""
    regular, current, card = map(col, PRICE_TYPES)
    group_keys = ["site", "week_start"]
    days = col("days")
    histogram = (
        scrapes.groupBy(*PAGE_KEY, "effective_day")
        .agg(*(F.max(f"{kind}_price").alias(kind) for kind in PRICE_TYPES))
        .where((regular > 0) & (current > 0))
        .groupBy(
            "site",
            week_start("effective_day").alias("week_start"),
            when(current < regular, ratio(regular - current, regular)).alias("depth"),
        )
        .agg(
            count("*").alias("days"),
            count_if((card > 0) & (card < current)).alias("cards"),
        )
        .transform(materialize)
    )
    discounted_days = F.sum(when(isnotnull("depth"), days).otherwise(0))
    medians = compute_exact_medians(
        histogram.where(isnotnull("depth")), group_keys, "depth", "days"
    )
    return (
        histogram.groupBy(*group_keys)
        .agg(
            F.sum(days).alias("page_days"),
            discounted_days.alias("discounted_days"),
            F.sum("cards").alias("card_days"),
            ratio(F.sum(col("depth") * days), discounted_days).alias("mean_depth"),
        )
        .join(
            medians.select(*group_keys, col("median").alias("median_depth")),
            group_keys,
            "left",
        )
    )


def find_price_outliers(scrapes: DataFrame, min_observations: int = 5) -> DataFrame:
    """Find prices far from their page's median, for pages with enough positive observations."""
    price = col("current_price")
    median = col("median_price")
    observations = (
        scrapes.where(price.isNotNull())
        .select(*PAGE_KEY, "effective_day", price)
        .distinct()
    )
    histogram = materialize(
        observations.where(price > 0).groupBy(*PAGE_KEY, price).count()
    )
    page_medians = (
        compute_exact_medians(histogram, PAGE_KEY, "current_price", "count")
        .where(col("value_count") >= min_observations)
        .withColumn("median_price", col("median").cast("decimal(28,3)"))
    )
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    return (
        look_up(observations, page_medians, PAGE_KEY)
        .select(
            *observations.columns,
            median,
            direction.alias("direction"),
            col("value_count").alias("positive_readings"),
        )
        .where(isnotnull("direction"))
    )


def competitor_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price change log from daily competitor scrapes."""
    return detect_price_changes(read_source(spark, data_dir, "competitor_scrapes"))


def competitor_prices_filled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return competitor prices, forward-filling scraping gaps for up to a week."""
    return forward_fill_prices(
        read_source(spark, data_dir, "competitor_scrapes"), settings.run_date
    )


def competitor_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each competitor's weekly discount frequency and depth."""
    return compute_discount_depth(read_source(spark, data_dir, "competitor_scrapes"))


def scrape_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in each page's scraped prices, such as zeros and missing decimal points."""
    return find_price_outliers(read_source(spark, data_dir, "competitor_scrapes"))
