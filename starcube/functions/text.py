"""Column expressions for text normalisation and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Normalise a name by lowercasing, trimming and collapsing repeated spaces."""
    return F.expr(f"lower(trim(regexp_replace({column}, ' +', ' ')))")


def day_first(column: str) -> Column:
    """Reformat yyyy-MM-dd dates as dd.MM.yyyy, leaving other values unchanged."""
    return F.regexp_replace(column, r"^(\d{4})-(\d{2})-(\d{2})\z", "$3.$2.$1")


def without_thousands_points(column: str) -> Column:
    """Strip thousands separators from amounts with exactly one comma: 1.234,56 becomes 1234,56."""
    return F.expr(f"""
        IF(regexp_count({column}, ',') = 1,
           concat(replace(substring_index({column}, ',', 1), '.'),
                  ',', substring_index({column}, ',', -1)),
           {column})""")
