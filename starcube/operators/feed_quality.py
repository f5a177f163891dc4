"""Data quality reports on feed records and their validation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions.money import safe_divide
from starcube.model import MasterData
from starcube.operators.cleaning import REJECT_RULES
from starcube.operators.joins import join_lookup
from starcube.operators.master_data import flatten_locations, flatten_products
from starcube.runtime import stage

OUTCOMES = ("accepted", *REJECT_RULES)


def count_records_by_outcome(validated: DataFrame) -> DataFrame:
    """Return the record count, share and parsed profit per outcome, including zero counts."""
    per_outcome = validated.groupBy(
        F.expr("coalesce(reject_reason, 'accepted') AS outcome")
    ).agg(F.expr("count(*) AS records"), F.expr("sum(profit) AS profit"))
    summary = per_outcome.selectExpr(
        "map_from_entries(collect_list(struct(outcome, struct(records, profit)))) AS figures",
        "sum(records) AS all_records",
    )
    return summary.select(
        "*", F.explode(F.lit(list(OUTCOMES))).alias("outcome")
    ).select(
        "outcome",
        F.expr("coalesce(figures[outcome].records, 0) AS records"),
        safe_divide("coalesce(figures[outcome].records, 0)", "all_records").alias(
            "share"
        ),
        F.expr("coalesce(figures[outcome].profit, 0) AS readable_profit"),
    )


def find_unmatched_sales(
    records: DataFrame, lookup: DataFrame, name_col: str
) -> DataFrame:
    """Return the rows whose ``name_col`` is non-null and has no exact match in the lookup."""
    return records.where(f"{name_col} IS NOT NULL").join(lookup, name_col, "left_anti")


def find_unmatched_names(records: DataFrame, master: MasterData) -> DataFrame:
    """Return unmatched shop and article names with record counts and first/last received times.

    ``in_master`` flags names that exist in the master data but have a broken parent reference.
    """

    def summarise_unmatched(
        name_col: str, lookup: DataFrame, master_table: DataFrame
    ) -> DataFrame:
        name_stats = records.groupBy(name_col).agg(
            F.expr("count(*) AS records"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
        master_names = master_table.selectExpr(
            f"name AS {name_col}", "true AS listed"
        ).distinct()
        return (
            find_unmatched_sales(name_stats, lookup, name_col)
            .join(master_names, name_col, "left")
            .selectExpr(
                f"'{name_col}' AS kind",
                f"{name_col} AS name",
                "records",
                "first_received",
                "last_received",
                "listed IS NOT NULL AS in_master",
            )
        )

    unmatched_shops = summarise_unmatched(
        "shop", flatten_locations(master), master.shopid
    )
    return unmatched_shops.union(
        summarise_unmatched("article", flatten_products(master), master.articleid)
    )


def reconcile_batches(validated: DataFrame) -> DataFrame:
    """Compute batch control totals: received, duplicate, missing, accepted and rejected records."""
    line_totals = validated.groupBy("batch_id", "line_no").agg(
        F.expr("count(*) AS records"),
        F.expr("count(reject_reason) AS rejected"),
        F.expr("sum(IF(reject_reason IS NULL, salesunit, 0)) AS units"),
        F.expr("sum(IF(reject_reason IS NULL, profit, 0)) AS profit"),
        F.expr("min(received_at) AS first_received"),
        F.expr("max(received_at) AS last_received"),
    )
    return line_totals.groupBy("batch_id").agg(
        F.expr("sum(records) AS records"),
        F.expr("sum(records - 1) AS resent_records"),
        F.expr("greatest(max(line_no), 0) - count_if(line_no >= 1) AS missing_lines"),
        F.expr("sum(records - rejected) AS accepted"),
        F.expr("sum(rejected) AS rejected"),
        F.expr("sum(units) AS accepted_units"),
        F.expr("sum(profit) AS accepted_profit"),
        F.expr("min(first_received) AS first_received"),
        F.expr("max(last_received) AS last_received"),
    )


def compute_misalignment_impact(validated: DataFrame) -> DataFrame:
    """Report the sales misbooked per batch by a load that pairs measures and members by position.

    Such a load stores a record's measures before a lookup fails, or before it finds that the
    date is not three parts with an integer month and year. Its lists are misaligned from that
    line on. A date in this format that is not a valid calendar day causes no misalignment.
    """
    matches_date_format = r"nvl(date_raw, '') RLIKE r'^[^.]*(\.\s*[+-]?\d+\s*){2}\z'"
    causes_misalignment = f"""reject_reason IN ('unknown_shop', 'unknown_article')
        OR reject_reason = 'bad_date' AND NOT {matches_date_format}"""
    batch_misalignments = (
        validated.where(causes_misalignment)
        .groupBy("batch_id")
        .agg(F.expr("min(line_no) AS first_shifted_line"), F.expr("count(*) AS shifts"))
    )
    is_misbooked = "reject_reason IS NULL AND line_no > first_shifted_line"
    return (
        join_lookup(validated, stage(batch_misalignments), "batch_id")
        .groupBy("batch_id", "first_shifted_line", "shifts")
        .agg(
            F.expr(f"count_if({is_misbooked}) AS misbooked_sales"),
            F.expr(f"sum(IF({is_misbooked}, profit, 0)) AS misbooked_profit"),
        )
        .fillna(0, "shifts")
    )


def profile_late_arrivals(sales: DataFrame) -> DataFrame:
    """Profile each shop's reporting lag in days and the profit reported after month end."""
    in_closed_month = "day < trunc(date(received_at), 'month')"
    return (
        sales.withColumn("lag", F.expr("datediff(date(received_at), day)"))
        .groupBy("shop")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(lag < 0) AS future_dated"),
            F.expr("count_if(lag = 0) AS same_day"),
            F.expr("count_if(lag BETWEEN 1 AND 7) AS within_week"),
            F.expr("count_if(lag > 7) AS later"),
            F.expr("max(lag) AS max_lag"),
            F.expr(f"sum(IF({in_closed_month}, profit, 0)) AS closed_month_profit"),
        )
    )


def match_returns_to_sales(sales: DataFrame) -> DataFrame:
    """Match each return to the latest purchase for its shop and article on or before its date.

    This as-of join runs on one row per shop, article and day, so its window size is bounded by
    the number of days, regardless of sales volume.
    """
    sales = stage(sales.select("row_id", "shop", "article", "day", "salesunit"))
    daily_sales = sales.groupBy("shop", "article", "day").agg(
        F.expr("max(row_id) FILTER (WHERE salesunit > 0) AS purchase_id"),
        F.expr("bool_or(salesunit < 0) AS has_returns"),
    )
    purchase = F.expr("IF(purchase_id IS NULL, NULL, struct(purchase_id, day))")
    as_of_window = Window.partitionBy("shop", "article").orderBy("day")
    latest_purchases = (
        daily_sales.withColumn(
            "purchase", F.last(purchase, ignorenulls=True).over(as_of_window)
        )
        .where("has_returns")
        .select("shop", "article", "day", "purchase")
    )
    return (
        sales.where("salesunit < 0")
        .join(latest_purchases, ["shop", "article", "day"])
        .selectExpr(
            "row_id",
            "shop",
            "article",
            "day",
            "purchase.purchase_id AS sale_row_id",
            "datediff(day, purchase.day) AS days_since_sale",
        )
    )
