"""Column expressions that derive calendar fields from dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(column: str) -> Column:
    """Return the months since January of year 0, an index that is contiguous across years."""
    return F.expr(f"year({column}) * 12 + month({column}) - 1")


def month_start(month_index: str) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.expr(
        f"make_date({month_index} div 12, {month_index} - {month_index} div 12 * 12 + 1, 1)"
    )


def day_block(column: str, bucket_days: int) -> Column:
    """Return the bucket index of a date or timestamp, using buckets of ``bucket_days`` days."""
    return F.expr(f"int(floor(unix_date(date({column})) / {bucket_days}))")


def period_label() -> Column:
    """Build the cross-tab row label for a city and quarter, such as "Bonn, Quarter 3, 2018"."""
    return F.expr("concat(state, ', Quarter ', quarter, ', ', year)")
