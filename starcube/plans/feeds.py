"""Jobs that read, clean and audit the sales feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.functions.money import cast_decimals_to_double
from starcube.model import FEED_FIELDS, MEASURES, SALE_COLUMNS
from starcube.operators import cleaning, deliveries, feed_quality, master_data, spelling
from starcube.plans.inputs import (
    land_feed,
    resolve_output_folder,
    read_catalogue,
    read_files,
    read_records,
    read_sales,
    read_validated_records,
)
from starcube.runtime import stage, tasks_sized_for
from starcube.sources import sales_files
from starcube.sources.tables import read_master_data, write_table

_PARSED_COLUMNS = ("day", "shop", "article", *MEASURES)


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five raw text fields from every feed file, flagging rows with fewer fields."""
    records = sales_files.scan_sales_csv(spark, land_feed(spark, data_dir))
    is_short = f"{cleaning.REJECT_RULES['short_row']} AS is_short"
    return sales_files.with_file_id(records).selectExpr(
        "file_id", *FEED_FIELDS, is_short
    )


def audit_feed_encoding(
    spark: SparkSession,
    data_dir: str,
    charsets: Sequence[str] = deliveries.AUDITED_CHARSETS,
) -> DataFrame:
    """Count decodable lines per feed file and charset to rule out incorrect encodings."""
    return deliveries.audit_feed_encoding(read_files(spark, data_dir), charsets)


def probe_feed_bytes(
    spark: SparkSession,
    data_dir: str,
    charsets: Sequence[str] = deliveries.PROBED_CHARSETS,
) -> DataFrame:
    """Decode each non-ASCII byte in the feed files with each of the given charsets."""
    return deliveries.probe_feed_bytes(read_files(spark, data_dir), charsets)


def transcode_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect each file's charset from the names it contains, and write a UTF-8 copy."""
    output_dir = resolve_output_folder(spark, output)
    files = read_files(spark, data_dir)
    detected = deliveries.detect_charsets(files, read_catalogue(spark, data_dir))
    charsets = write_table(detected, f"{output_dir}/charsets")
    sales_files.land_files(
        deliveries.transcode_files(files, charsets), f"{output_dir}/utf8"
    )
    return charsets


def find_resent_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag duplicate feed files and write the list of originals to load."""
    files = deliveries.find_resent_files(read_files(spark, data_dir))
    originals = files.where("NOT is_resent").select("file_id")
    write_table(originals, f"{resolve_output_folder(spark, output)}/originals")
    return files


def parse_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's profit."""
    parsed = cleaning.parse_profit(read_records(spark, data_dir))
    return cast_decimals_to_double(parsed.select("row_id", "profit_raw", "profit"))


def parse_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's units."""
    parsed = cleaning.parse_units(read_records(spark, data_dir))
    return parsed.select("row_id", "units_raw", "salesunit")


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's sale date."""
    parsed = cleaning.parse_sale_date(read_records(spark, data_dir))
    return parsed.select("row_id", "date_raw", "day")


def add_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month and year columns derived from the sale date."""
    return cleaning.add_month_year(parse_sale_date(spark, data_dir)).drop("date_raw")


def add_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a quarter column derived from the sale date."""
    return cleaning.add_quarter(parse_sale_date(spark, data_dir)).drop("date_raw")


def parse_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's profit, units and calendar fields; unparseable values become null."""
    parsed = cleaning.add_calendar(cleaning.parse_fields(read_records(spark, data_dir)))
    return cast_decimals_to_double(
        parsed.select(
            "row_id", "profit", "salesunit", "day", "month", "quarter", "year"
        )
    )


def filter_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records that have all five fields."""
    return cleaning.filter_complete_records(read_records(spark, data_dir)).select(
        "row_id", *FEED_FIELDS
    )


def filter_zero_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records whose units and profit are parseable and nonzero."""
    sales = cleaning.filter_nonzero_sales(
        cleaning.parse_fields(read_records(spark, data_dir))
    )
    return cast_decimals_to_double(sales.select("row_id", *MEASURES))


def lookup_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its shop's ``land``, region and city, or nulls if unmatched."""
    shops = stage(master_data.flatten_locations(read_master_data(spark, data_dir)))
    enriched = cleaning.lookup_shop(read_records(spark, data_dir), shops)
    return enriched.select("row_id", "shop", "land", "region", "state")


def lookup_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its article's hierarchy and price, or nulls if unmatched."""
    articles = stage(master_data.flatten_products(read_master_data(spark, data_dir)))
    enriched = cleaning.lookup_article(read_records(spark, data_dir), articles)
    return cast_decimals_to_double(
        enriched.select("row_id", "article", "category", "family", "class", "price")
    )


def _write_outcomes(
    validated: DataFrame, output_dir: str, *extra_cols: str
) -> DataFrame:
    """Write records to the ``outcome=accepted`` and ``outcome=quarantine`` partitions in one pass.

    Accepted sales keep their parsed values; rejected records keep their raw text.
    """
    parsed_exprs = (
        f"IF(reject_reason IS NULL, {column}, NULL) AS {column}"
        for column in ("day", *MEASURES)
    )
    outcomes = cleaning.nullify_accepted_raw_fields(validated).selectExpr(
        *(
            "row_id",
            *extra_cols,
            "reject_reason",
            "field_count",
            *FEED_FIELDS,
            *parsed_exprs,
        ),
        "IF(reject_reason IS NULL, 'accepted', 'quarantine') AS outcome",
    )
    return write_table(outcomes, output_dir, ["outcome"], rebalance=False)


def split_rejected_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accepted sales, and quarantine the other records with their first reject reason."""
    with tasks_sized_for(read_records(spark, data_dir)):
        outcomes = _write_outcomes(
            read_validated_records(spark, data_dir),
            resolve_output_folder(spark, output),
        )
    return outcomes.where("outcome = 'quarantine'").select(
        "row_id", "reject_reason", *FEED_FIELDS
    )


def repair_rejected_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply safe repairs to rejected records, revalidate them, and write both outcomes."""
    records = read_records(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    _, rejected = cleaning.split_rejected_sales(
        cleaning.validate_records(records, catalogue)
    )
    quarantined = rejected.selectExpr(
        "row_id", "reject_reason AS old_reason", "field_count", *FEED_FIELDS
    )
    repaired = cleaning.repair_records(quarantined, catalogue)
    revalidated = cleaning.validate_records(repaired, catalogue)
    outcomes = _write_outcomes(
        revalidated, resolve_output_folder(spark, output), "old_reason"
    )
    parsed_exprs = (
        f"IF(reject_reason IS NULL, {column}, NULL) AS {column}"
        for column in _PARSED_COLUMNS
    )
    return cast_decimals_to_double(
        outcomes.selectExpr(
            "row_id", "old_reason", "reject_reason AS new_reason", *parsed_exprs
        )
    )


def enrich_accepted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted sales as typed rows with location, product and calendar attributes."""
    return cast_decimals_to_double(
        read_sales(spark, data_dir).select("row_id", *SALE_COLUMNS)
    )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and total amounts for accepted sales and for each reject reason."""
    return cast_decimals_to_double(
        feed_quality.count_records_by_outcome(read_validated_records(spark, data_dir))
    )


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop and article names in the feed that have no match in the master data."""
    records = read_records(spark, data_dir)
    return feed_quality.find_unmatched_names(records, read_master_data(spark, data_dir))


def suggest_article_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known article within edit distance 2 for each unmatched article name."""
    articles = master_data.flatten_products(read_master_data(spark, data_dir))
    return spelling.suggest_article_matches(read_records(spark, data_dir), articles)


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch control totals for reconciliation with the senders."""
    return cast_decimals_to_double(
        feed_quality.reconcile_batches(read_validated_records(spark, data_dir))
    )


def misalignment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per batch that would be misattributed by a load using a positional join."""
    return cast_decimals_to_double(
        feed_quality.compute_misalignment_impact(
            read_validated_records(spark, data_dir)
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's reporting lag and its late-arriving profit for closed months."""
    return cast_decimals_to_double(
        feed_quality.profile_late_arrivals(read_sales(spark, data_dir))
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the most recent prior sale of the same article in the same shop."""
    return feed_quality.match_returns_to_sales(read_sales(spark, data_dir))
