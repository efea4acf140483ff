"""Exact decimal arithmetic. Results are rounded once, always half away from zero.

Spark reduces the scale of a product whose precision would exceed 38 digits, and rounds every
quotient. Rounding such a result again to cents can be off by a cent, so operands are cast to
narrower types before multiplying, and quotients are rounded directly at the target scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(28,2)"
QUANTITY_TYPE = "decimal(28,3)"
UNITS_TYPE = "decimal(28,6)"
COST_TYPE = "decimal(28,7)"

# The widest unit and quantity types that multiply by an 18-digit price or cost without rounding.
UNITS_FACTOR_TYPE = "decimal(19,6)"
QUANTITY_FACTOR_TYPE = "decimal(19,3)"


def cents(value: Column) -> Column:
    """Round an exact decimal value to two decimal places."""
    return value.cast(AMOUNT_TYPE)


def multiply_to_cents(price: Column, units: Column) -> Column:
    """Multiply ``price`` by ``units`` and round to cents."""
    return cents(price.cast(PRICE_TYPE) * units.cast(UNITS_FACTOR_TYPE))


def divide_and_round(
    dividend: Column, divisor: Column, scale: int, decimals: int = 12
) -> Column:
    """Return the exact quotient rounded to ``scale`` places, or null if the divisor is zero.

    Spark rounds the quotient of maximum-precision decimals to six places. The divisor is scaled
    so that this rounding happens at the target digit, which avoids double rounding. The dividend
    may have up to ``decimals`` decimal places (at most twelve), and the divisor up to six.
    """
    scale_factor = 10 ** (6 - scale)
    scaled_divisor = (divisor * scale_factor).cast("decimal(38,6)")
    return (
        try_divide(dividend.cast(f"decimal(38,{decimals})"), scaled_divisor)
        * scale_factor
    )


def prorate(
    amount: Column, decimals: int, weight: Column, total_weight: Column
) -> Column:
    """Return ``amount * weight / total_weight`` rounded to cents, without narrowing any operand.

    A product keeps six decimal places regardless of its precision. ``weight`` may use five, so the
    amount is scaled from ``decimals`` places down to one, and the divisor by the same factor.
    """
    scale_factor = 10 ** (decimals - 1)
    product = (amount * scale_factor).cast("decimal(38,1)") * weight
    return cents(divide_and_round(product, total_weight * scale_factor, 2, decimals=6))


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to cents, or null if the divisor is zero."""
    return cents(divide_and_round(dividend, divisor, 2))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return ``ratio``, or 0 if the divisor is zero, regardless of the dividend."""
    return when(divisor == 0, 0.0).otherwise(ratio(dividend, divisor))


def clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Clamp ``value`` to a range. Null bounds are ignored."""
    return least(greatest(value, lower_bound), upper_bound)


def sum_or_zero(value: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)
