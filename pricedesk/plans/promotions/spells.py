"""Promotion spells (periods of consecutive promoted days) and their sales uplift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    min_by,
    when,
)

from pricedesk.functions.money import QUANTITY_TYPE, ratio, sum_or_zero
from pricedesk.operators.joins import join_date_ranges
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source

# Length of the window before a spell used to measure the product's baseline sales.
BASELINE_DAYS = 28

SPELL_COLUMNS = ["sku", "start_day", "end_day", "spell_days"]


def build_spells(promoted_days: DataFrame) -> DataFrame:
    """Group each product's consecutive promoted days into spells, even across campaign changes."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("sku").orderBy("promo_day"))
    previous_end = lag("end_day").over(Window.partitionBy("sku").orderBy("start_day"))
    return (
        promoted_days.withColumn("run", col("promo_day") - row_number)
        .groupBy("sku", "run")
        .agg(
            F.min("promo_day").alias("start_day"),
            F.max("promo_day").alias("end_day"),
            count("*").cast("int").alias("spell_days"),
            min_by("campaign", "promo_day").alias("first_campaign"),
            count_distinct("campaign").alias("campaign_count"),
        )
        .withColumn("rest_days", datediff("start_day", previous_end) - 1)
        .drop("run")
    )


def get_measurable_spells(promoted_days: DataFrame, settings: Settings) -> DataFrame:
    """Return completed spells whose full baseline is in the input, adding ``baseline_start``."""
    earliest_start = settings.input_start + timedelta(BASELINE_DAYS)
    return (
        build_spells(promoted_days)
        .where(
            (col("start_day") >= earliest_start) & (col("end_day") <= settings.run_date)
        )
        .withColumn("baseline_start", col("start_day") - BASELINE_DAYS)
    )


def build_product_days(lines: DataFrame, promoted_days: DataFrame) -> DataFrame:
    """Return ``quantity`` and ``promoted`` for each ``sku`` and ``day`` with a sale or promotion."""
    sales = lines.select("sku", col("order_day").alias("day"), "quantity")
    promo_flags = promoted_days.select(
        "sku", col("promo_day").alias("day"), lit(True).alias("promoted")
    )
    return (
        sales.unionByName(promo_flags, allowMissingColumns=True)
        .groupBy("sku", "day")
        .agg(
            sum_or_zero("quantity", QUANTITY_TYPE).alias("quantity"),
            (count("promoted") > 0).alias("promoted"),
        )
    )


def compute_uplift(
    lines: DataFrame, promoted_days: DataFrame, settings: Settings
) -> DataFrame:
    """Divide each spell's average daily quantity by that of its unpromoted baseline days."""
    product_days = build_product_days(
        lines.where(isnull("item_pack_sku")), promoted_days
    )
    spells = get_measurable_spells(promoted_days, settings)
    in_spell = col("day") >= col("start_day")
    quantity = col("quantity")
    promo_rate = ratio(col("promo_quantity"), col("spell_days"))
    baseline_rate = ratio(col("baseline_quantity"), col("baseline_days"))
    baseline_days = BASELINE_DAYS - count_if(col("promoted") & ~in_spell)
    return (
        join_date_ranges(
            product_days, spells, ["sku"], "day", ("baseline_start", "end_day")
        )
        .groupBy(*SPELL_COLUMNS)
        .agg(
            sum_or_zero(when(in_spell, quantity), QUANTITY_TYPE).alias(
                "promo_quantity"
            ),
            baseline_days.cast("int").alias("baseline_days"),
            sum_or_zero(when(~col("promoted"), quantity), QUANTITY_TYPE).alias(
                "baseline_quantity"
            ),
        )
        .withColumn(
            "uplift", when(col("baseline_quantity") > 0, promo_rate / baseline_rate)
        )
    )


def promo_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge daily promotion entries into contiguous promotion periods per product."""
    return build_spells(
        get_promoted_days(read_source(spark, data_dir, "promo_calendar"), settings)
    )


def promo_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare daily quantity in each promotion period with unpromoted days in the prior four weeks."""
    sources = Sources.from_folder(spark, data_dir)
    lines = counted_lines(sources.order_lines, settings)
    return compute_uplift(
        lines, get_promoted_days(sources.promo_calendar, settings), settings
    )
