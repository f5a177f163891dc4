"""Monetary helpers. Amounts are summed and compared as decimals, and cast to double for output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Storage type for sums of decimal(18,2) amounts.
MONEY_TOTAL = "decimal(28,2)"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def growth_rate(current: str, previous: str) -> Column:
    """Return the relative change, positive for an increase even if ``previous`` is negative."""
    return safe_divide(f"{current} - {previous}", f"abs({previous})")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the last step of a report."""
    return df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
