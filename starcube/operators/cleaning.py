"""Parse, enrich and validate raw feed records, assigning a reject reason to invalid ones.

A record has a ``field_count`` and the five text fields. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.parsing import readable_amount, readable_day, readable_units
from starcube.functions.text import day_first, folded, without_thousands_points
from starcube.model import FEED_FIELDS, LOCATION, PRODUCT
from starcube.operators.joins import prepare_skew_join_lookup, join_lookup
from starcube.operators.master_data import Catalogue, is_valid_member

# Validation rules in evaluation order; the first match determines the reject reason.
REJECT_RULES = {
    "short_row": f"field_count < {len(FEED_FIELDS)}",
    "bad_profit": "profit IS NULL",
    "bad_units": "salesunit IS NULL",
    "zero_measure": "salesunit = 0 OR profit = 0",
    "unknown_shop": "shop_is_sound IS NULL",
    "unknown_article": "article_is_sound IS NULL",
    "bad_date": "day IS NULL",
    "bad_master": "NOT (shop_is_sound AND article_is_sound)",
}


def parse_profit(records: DataFrame) -> DataFrame:
    """Parse ``profit_raw`` into ``profit`` with two decimal places, or null if it is invalid."""
    return records.withColumn("profit", readable_amount("profit_raw"))


def parse_units(records: DataFrame) -> DataFrame:
    """Parse ``units_raw`` into ``salesunit``, or null if it is invalid."""
    return records.withColumn("salesunit", readable_units("units_raw"))


def parse_sale_date(records: DataFrame) -> DataFrame:
    """Parse ``date_raw`` into ``day``, or null if it is invalid."""
    return records.withColumn("day", readable_day("date_raw"))


def parse_fields(records: DataFrame) -> DataFrame:
    """Add ``profit``, ``salesunit`` and ``day``, each parsed independently."""
    return parse_sale_date(parse_units(parse_profit(records)))


def add_month_year(df: DataFrame) -> DataFrame:
    """Add the ``month`` and ``year`` of ``day``."""
    return df.withColumns({"month": F.month("day"), "year": F.year("day")})


def add_quarter(df: DataFrame) -> DataFrame:
    """Add the calendar ``quarter`` of ``day``, from 1 to 4."""
    return df.withColumn("quarter", F.quarter("day"))


def add_calendar(df: DataFrame) -> DataFrame:
    """Add the ``month``, ``year`` and ``quarter`` of ``day``."""
    return add_quarter(add_month_year(df))


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep the records that have all five fields."""
    return records.where(f"NOT ({REJECT_RULES['short_row']})")


def filter_nonzero_sales(sales: DataFrame) -> DataFrame:
    """Keep the parsed sales whose units and profit are both non-null and non-zero."""
    return sales.where(f"NOT ({REJECT_RULES['zero_measure']})")


def lookup_shop(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the shop's land, region and state; ``shop_is_sound`` is null for an unknown name."""
    lookup = shops.select(
        *LOCATION.attributes, is_valid_member(LOCATION).alias("shop_is_sound")
    )
    return join_lookup(sales, lookup, "shop")


def lookup_article(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the article's hierarchy and price; ``article_is_sound`` is null for an unknown name."""
    lookup = articles.select(
        *PRODUCT.attributes, is_valid_member(PRODUCT).alias("article_is_sound")
    )
    return join_lookup(sales, lookup, "article")


def lookup_shop_and_article(sales: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Look up both the shop and the article."""
    return lookup_shop(lookup_article(sales, catalogue.articles), catalogue.shops)


def validate_records(records: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Parse and enrich every record and add its ``reject_reason``, null for an accepted sale.

    No record is dropped or duplicated. Streaming DataFrames are supported.
    """
    enriched = lookup_shop_and_article(parse_fields(records), catalogue)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_RULES.items()
    )
    return enriched.withColumn(
        "reject_reason", F.expr(f"CASE {when_clauses} END")
    ).drop("shop_is_sound", "article_is_sound")


def split_rejected_sales(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(accepted, rejected)``; every record is in exactly one."""
    accepted = validated.where("reject_reason IS NULL").drop("reject_reason")
    return accepted, validated.where("reject_reason IS NOT NULL")


def nullify_accepted_raw_fields(validated: DataFrame) -> DataFrame:
    """Null out the raw date, units and profit of accepted sales; only quarantine needs them."""
    raw_cols = ("date_raw", "units_raw", "profit_raw")
    return validated.withColumns(
        {name: F.expr(f"IF(reject_reason IS NULL, NULL, {name})") for name in raw_cols}
    )


def get_accepted_sales(records: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the valid records, enriched with the location, product and time hierarchies."""
    accepted, _ = split_rejected_sales(validate_records(records, catalogue))
    return add_calendar(accepted)


def _correct_name_spelling(
    records: DataFrame, lookup: DataFrame, name_col: str
) -> DataFrame:
    """Replace a name with the lookup's spelling if its normalised form has exactly one match."""
    canonical_names = (
        lookup.groupBy(folded(name_col).alias("folded_name"))
        .agg(F.expr(f"min({name_col}) AS spelling"), F.expr("count(*) AS spellings"))
        .where("spellings = 1")
    )
    return (
        records.withColumn("folded_name", folded(name_col))
        .join(prepare_skew_join_lookup(canonical_names), "folded_name", "left")
        .withColumn(name_col, F.coalesce("spelling", name_col))
        .select(*records.columns)
    )


def repair_records(records: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Fix unambiguous formatting errors: ISO dates, thousands separators, case and whitespace."""
    repaired = records.withColumns(
        {
            "date_raw": day_first("date_raw"),
            "profit_raw": without_thousands_points("profit_raw"),
        }
    )
    return _correct_name_spelling(
        _correct_name_spelling(repaired, catalogue.shops, "shop"),
        catalogue.articles,
        "article",
    )
