"""Validation and rounding for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare returns at this many decimal places so floating-point error never moves one across a bin edge.
RETURN_DIGITS = 12
# Growth factors that match to this many decimal places are treated as ties.
PERFORMANCE_DIGITS = 9
# A column with a standard deviation below this is treated as constant.
MIN_STDDEV = 1e-12


def is_finite(col_name: str) -> Column:
    """Check that a column is neither NaN nor infinite. Relies on Spark ordering NaN above every number."""
    return F.expr(f"abs({col_name}) < double('Infinity')")


def is_valid_price(col_name: str) -> Column:
    """Check that a price is positive and finite. Returns null for null input."""
    return F.expr(f"{col_name} > 0 AND {col_name} < double('Infinity')")


def fast_round_sql(expression: str, digits: int) -> str:
    """Build SQL that rounds in floating point, avoiding the per-row decimal allocation of ``round``."""
    return f"(rint(({expression}) * 1e{digits}) / 1e{digits} + 0e0)"


def fast_round(expression: str, digits: int) -> Column:
    """Round a named column or SQL expression using :func:`fast_round_sql`."""
    return F.expr(fast_round_sql(expression, digits))
