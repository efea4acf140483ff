"""Comparison of our daily prices with competitor prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from pricedesk.functions.dates import in_date_range
from pricedesk.functions.money import cents, divide_to_cents, multiply_to_cents
from pricedesk.operators.partitions import same_day_condition
from pricedesk.plans.competitors.matrix import (
    competitor_column,
    competitor_columns,
    build_merged_matrix,
)
from pricedesk.plans.sales.allocation import allocate_pack_amounts
from pricedesk.plans.sales.daily import SALES_KEY, build_daily_sales
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

# A competitor price that differs from ours by more than this factor is treated as a mismatch.
MAX_PLAUSIBLE_RATIO = 2


def discount_price_kinds(settings: Settings) -> list[str]:
    """Return the non-regular price kinds, or an empty list if ``regular`` is not configured."""
    kinds = settings.price_kinds
    return [kind for kind in kinds if kind != "regular"] if "regular" in kinds else []


def comparison_columns(settings: Settings) -> list[str]:
    """Return the names of the columns added by ``with_competitor_prices``."""
    return [
        *competitor_columns("price", settings),
        *competitor_columns("valued", settings),
        *competitor_columns("discount", settings, discount_price_kinds(settings)),
        *competitor_columns("index", settings, discount_price_kinds(settings)),
    ]


def is_implausibly_low(competitor_price: Column, our_price: Column) -> Column:
    """Check whether a competitor's price is implausibly far below ours."""
    return our_price > competitor_price * MAX_PLAUSIBLE_RATIO


def is_implausibly_high(competitor_price: Column, our_price: Column) -> Column:
    """Check whether a competitor's price is implausibly far above ours."""
    return competitor_price > our_price * MAX_PLAUSIBLE_RATIO


def unpivot_current_prices(matrix: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot current prices to ``sku``, ``order_day``, ``competitor`` and ``competitor_price``."""
    codes = settings.competitor_codes
    prices = [
        col(competitor_column(code, "current", "price")).alias(code) for code in codes
    ]
    return (
        matrix.withColumnRenamed("effective_day", "order_day")
        .unpivot(["sku", "order_day"], prices, "competitor", "competitor_price")
        .where(isnotnull("order_day") & isnotnull("competitor_price"))
    )


def join_days(sales: DataFrame, prices: DataFrame, in_place: bool) -> DataFrame:
    """Left join on ``sku`` and ``order_day``. Set ``in_place`` if sales are partitioned by SKU."""
    renamed_prices = prices.withColumnsRenamed(
        {"sku": "_priced_sku", "order_day": "_priced_day"}
    )
    condition = expr("sku = _priced_sku") & same_day_condition(
        "order_day", "_priced_day", in_place
    )
    return sales.join(renamed_prices, condition, "left").drop(
        "_priced_sku", "_priced_day"
    )


def with_competitor_prices(
    sales: DataFrame,
    matrix: DataFrame,
    settings: Settings,
    plausible_only: bool = True,
    in_place: bool = False,
) -> DataFrame:
    """Add daily competitor prices, our units valued at those prices, discounts and indices.

    The discount index is ``1 - our discount / competitor discount``: 1 if we give no discount,
    0 if the discounts match, negative if ours is larger, and null if the competitor gives none.
    See ``join_days`` for ``in_place``.
    """
    price_columns = competitor_columns("price", settings)
    matrix_in_range = matrix.where(in_date_range("effective_day", *settings.input_days))
    prices = matrix_in_range.select(
        "sku", col("effective_day").alias("order_day"), *price_columns
    )
    joined = join_days(sales, prices, in_place)
    if plausible_only:
        joined = joined.withColumns(
            {name: _null_if_implausible(col(name)) for name in price_columns}
        )

    derived_columns = {
        name: multiply_to_cents(col(price_col), col("units"))
        for name, price_col in zip(
            competitor_columns("valued", settings), price_columns, strict=True
        )
    }
    for competitor in settings.competitor_codes:
        regular_price = col(competitor_column(competitor, "regular", "price"))
        for kind in discount_price_kinds(settings):
            discount = regular_price - col(competitor_column(competitor, kind, "price"))
            discount_index = 1 - divide_to_cents(col("discount"), discount)
            derived_columns[competitor_column(competitor, kind, "discount")] = cents(
                discount
            )
            derived_columns[competitor_column(competitor, kind, "index")] = cents(
                discount_index
            )
    return joined.withColumns(derived_columns)


def _null_if_implausible(competitor_price: Column) -> Column:
    our_price = col("unit_price")
    return when(
        ~is_implausibly_low(competitor_price, our_price)
        & ~is_implausibly_high(competitor_price, our_price),
        competitor_price,
    )


def summarise_rejected_prices(
    sales: DataFrame, matrix: DataFrame, settings: Settings, in_place: bool = False
) -> DataFrame:
    """Summarise how often and when current prices were implausible, per product and competitor."""
    competitor_price = col("competitor_price")
    our_price = col("unit_price")
    rejected_day = when(
        is_implausibly_low(competitor_price, our_price)
        | is_implausibly_high(competitor_price, our_price),
        col("order_day"),
    )
    # The final filter drops sales without a competitor price. An inner join would filter pack and
    # non-pack sales differently, which would prevent them from reusing the same shuffle.
    return (
        sales.where(our_price > 0)
        .transform(join_days, unpivot_current_prices(matrix, settings), in_place)
        .groupBy("sku", "competitor")
        .agg(
            count("*").alias("compared_rows"),
            count_if(is_implausibly_low(competitor_price, our_price)).alias(
                "too_low_rows"
            ),
            count_if(is_implausibly_high(competitor_price, our_price)).alias(
                "too_high_rows"
            ),
            F.min(rejected_day).alias("first_rejected_day"),
            F.max(rejected_day).alias("last_rejected_day"),
        )
        .where(isnotnull("first_rejected_day"))
    )


def competitor_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare our daily prices with plausible competitor prices, including discount indices."""
    sources = Sources.from_folder(spark, data_dir).without_costs()
    sales = build_daily_sales(sources, settings)
    matrix = build_merged_matrix(sources, settings)
    comparison = with_competitor_prices(
        allocate_pack_amounts(sales), matrix, settings, in_place=sales.by_product
    )
    return comparison.select(
        *SALES_KEY, "unit_price", "discount", *comparison_columns(settings)
    )


def implausible_competitor_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report products with implausible competitor prices, which suggest incorrect product links."""
    sources = Sources.from_folder(spark, data_dir).without_costs()
    sales = build_daily_sales(sources, settings)
    matrix = build_merged_matrix(sources, settings)
    return summarise_rejected_prices(
        allocate_pack_amounts(sales), matrix, settings, sales.by_product
    )
