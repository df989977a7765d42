"""Lenient number parsing, order-independent sums and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_sum, when
from pyspark.sql.window import WindowSpec

from storelens.functions.columns import ColumnOrName, as_column

_EXACT_DECIMAL_TYPE = "decimal(38,15)"

# Spark's own cast would also accept 'NaN', 'inf', '1d' and hexadecimal floats.
_DECIMAL_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def readable_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null for invalid values such as '', 'n/a' and '1,204'."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zero_if_null(column: ColumnOrName) -> Column:
    """Coalesce null to 0."""
    return coalesce(column, lit(0))


def to_decimal(column: ColumnOrName) -> Column:
    """Cast to a decimal with scale 15. Overflows to null at 1e23, so callers must fall back to the double."""
    return as_column(column).try_cast(_EXACT_DECIMAL_TYPE)


def exact_sum(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return a sum that is independent of partitioning as a double, either per group or over `window`.

    The sum uses decimal arithmetic. If a value or the sum overflows, the group falls back to doubles, so a corrupt
    value is not silently dropped and does not fail the job. Integer counts are exact in doubles and do not need this.
    """
    aggs = [F.max(F.abs(column)), try_sum(to_decimal(column)), F.sum(column)]
    max_abs, decimal_sum, double_sum = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    return coalesce(
        when(to_decimal(max_abs).isNotNull(), decimal_sum.cast("double")), double_sum
    )


def exact_sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate with `exact_sum`, returning 0 if there are no non-null values."""
    return zero_if_null(exact_sum(column))


def total(column: ColumnOrName) -> Column:
    """Return the sum of a column as a double, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(column).cast("double"))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide without rounding, returning null if the divisor is 0."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert micros (millionths of a currency unit) to an exact decimal amount."""
    return as_column(micros).cast("decimal(19,0)") * expr("0.000001BD")
