"""Monetary amounts as exact decimals: aggregated at six decimal places and rounded to cents for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.text import is_decimal_number

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,6)"

# Amounts of this magnitude or more are treated as missing. So is NaN, which Spark sorts above every number.
_AMOUNT_LIMIT = 1e12
# Smaller magnitudes round to zero at six decimal places. Comparing against this avoids a decimal cast in filters.
_HALF_UNIT = 5e-7


def is_priced(price: Column) -> Column:
    """Check whether a floating-point price is finite and in range."""
    return F.abs(price) < _AMOUNT_LIMIT


def is_valid_price(price: Column) -> Column:
    """Check whether a price is non-negative and in range."""
    return (price > -_HALF_UNIT) & (price < _AMOUNT_LIMIT)


def is_positive_price(price: Column) -> Column:
    """Check whether a price is positive and in range."""
    return (price >= _HALF_UNIT) & (price < _AMOUNT_LIMIT)


def is_negative_price(price: Column) -> Column:
    """Check whether a price is negative and in range."""
    return (price <= -_HALF_UNIT) & (price > -_AMOUNT_LIMIT)


def price_to_decimal(price: Column) -> Column:
    """Cast a floating-point price to a decimal, returning null if it is NaN, infinite or out of range."""
    return price.try_cast(AMOUNT_TYPE)


def to_amount(text: Column) -> Column:
    """Parse a string as a decimal. Malformed text, decimal commas, currency signs and out-of-range values give null."""
    # Check the magnitude as a double first, so extreme exponents never reach the decimal parser.
    magnitude = F.when(is_decimal_number(text), F.abs(text.try_cast("double")))
    return F.when(
        magnitude.between(_HALF_UNIT / 10, _AMOUNT_LIMIT), text.try_cast(AMOUNT_TYPE)
    ).when(magnitude < 1, F.lit(0).cast(AMOUNT_TYPE))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def line_gross(qty: Column, price: Column) -> Column:
    """Return quantity times unit price as an exact decimal, or null if either is missing."""
    return qty * price_to_decimal(price)


def round_money(amount: Column | str, scale: int = 2) -> Column:
    """Round half to even, to cents by default."""
    return F.bround(amount, scale).cast(f"decimal(38,{scale})")


def net_revenue(gross: Column | str, refunds: Column | str) -> Column:
    """Return gross plus refunds, which are negative. Both are rounded first so the reported columns reconcile."""
    return round_money(gross) + round_money(refunds)


def revenue_columns(gross: Column | str, refunds: Column | str) -> list[Column]:
    """Build a report's gross revenue, refunds and net revenue columns from unrounded sums."""
    return [
        round_money(gross).alias("gross_revenue_eur"),
        round_money(refunds).alias("refunds_eur"),
        net_revenue(gross, refunds).alias("net_revenue_eur"),
    ]


def format_money(amount: Column, decimals: int = 2) -> Column:
    """Format an amount with fixed decimal places and no thousands separator, exponent or negative zero."""
    return round_money(amount, decimals).cast("string")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use this as the last step of a job, after all arithmetic."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
