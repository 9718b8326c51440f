"""Column expressions for price slot selection, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.schemas import PRICE

# An element's price is stored in slot 1 if its conversion module is 3, otherwise in slot 4.
SPECIAL_MODULE, SPECIAL_SLOT, USUAL_SLOT = 3, 1, 4

# A mapped tier of 0 or null is a wildcard; any other value must match exactly.
MATCHES_TIER = "coalesce(mapped_tier, 0) IN (0, tier)"


def price_slot(module_col: str = "module_code") -> Column:
    """Return the slot that stores an element's price."""
    return F.expr(f"if({module_col} = {SPECIAL_MODULE}, {SPECIAL_SLOT}, {USUAL_SLOT})")


def is_finite(value: Column) -> Column:
    """Check that `value` is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < float("inf")


def to_price(value: Column) -> Column:
    """Cast a double to a decimal with scale 4, rounding half away from zero; null on overflow."""
    return value.try_cast(PRICE)


def format_four_decimals(value: Column) -> Column:
    """Format a number of any magnitude with four decimal places and no scientific notation."""
    exact = value.try_cast("decimal(38,4)").cast("string")
    fallback = F.when(value.isNotNull(), F.format_string("%.4f", value.cast("double")))
    return F.coalesce(exact, fallback)


def price_sum(price_col: str = "price") -> Column:
    """Sum prices exactly, using a decimal type wide enough to avoid overflow."""
    return F.sum(F.col(price_col).cast("decimal(18,4)"))
