"""Parse amounts, units and dates from feed text. Malformed values return null and never raise.

Spark's casts are more lenient than the feed format, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)"
_PLAIN_AMOUNT_PATTERN = rf"^[ \t]*+{_MANTISSA_PATTERN}[ \t]*+\z"
_SCIENTIFIC_AMOUNT_PATTERN = rf"^[ \t]*+{_MANTISSA_PATTERN}[eE][+-]?\d++[ \t]*+\z"
_INTEGER_PATTERN = r"^[ \t]*+[+-]?\d++[ \t]*+\z"
_DAY_MONTH_YEAR_PATTERN = r"^\d{1,2}\.\d{1,2}\.(?!0000)\d{4}\z"


def readable_amount(column: str) -> Column:
    """Text with a decimal comma or point as decimal(18,2), halves of a cent away from zero."""
    number = f"replace({column}, ',', '.')"
    # An exponent can be out of range for decimal arithmetic, so check the magnitude first.
    return F.expr(f"""
        CASE WHEN {column} RLIKE r'{_PLAIN_AMOUNT_PATTERN}' THEN try_cast({number} AS decimal(18,2))
             WHEN {column} NOT RLIKE r'{_SCIENTIFIC_AMOUNT_PATTERN}' THEN NULL
             WHEN abs(try_cast({number} AS double)) < 1e-3 THEN 0.00
             WHEN abs(try_cast({number} AS double)) < 1e17 THEN try_cast({number} AS decimal(18,2))
        END""")


def readable_units(column: str) -> Column:
    """Parse a signed 32-bit integer. Decimal notation such as "3.0" is rejected."""
    return F.expr(
        f"IF({column} RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS int), NULL)"
    )


def readable_day(column: str) -> Column:
    """Parse a valid date in day.month.year format, independent of the session time zone."""
    year = f"substring_index({column}, '.', -1)"
    month = f"substring_index(substring_index({column}, '.', 2), '.', -1)"
    day = f"substring_index({column}, '.', 1)"
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return F.expr(f"IF({column} RLIKE r'{_DAY_MONTH_YEAR_PATTERN}', {date}, NULL)")
