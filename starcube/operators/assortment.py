"""Assortment analysis: profit shares, rankings, ABC classes, cohorts and dormant articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.money import safe_divide
from starcube.model import PRODUCT
from starcube.operators.ordering import rank_in_groups, top_n_per_group
from starcube.operators.star import filter_purchases, sum_measures_by
from starcube.runtime import checkpoint


def hierarchy_share_of_parent(star: DataFrame) -> DataFrame:
    """Return each product hierarchy node's share of parent profit and sibling rank, per year.

    Nodes are identified by their full path, so equal names under different parents stay distinct.
    """
    levels = PRODUCT.levels
    grouping_sets = [["year", *levels[:depth]] for depth in range(1, len(levels) + 1)]
    nodes_df = (
        sum_measures_by(star, "year", *levels)
        .groupingSets(grouping_sets, "year", *levels)
        .agg(
            F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(profit) AS profit"),
        )
        .withColumn(
            "parent", F.expr(f"slice(array({', '.join(levels)}), 1, depth - 1)")
        )
    )
    return rank_in_groups(
        nodes_df, ["year", "parent"], [F.desc("profit")], weight="profit"
    ).select(
        "year",
        "depth",
        *levels,
        "profit",
        safe_divide("profit", "group_weight").alias("share_of_parent"),
        F.expr("int(rank) AS sibling_rank"),
    )


def top_articles_per_state_quarter(star: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most profitable articles per city and quarter, breaking ties by article name."""
    group_cols = ["state", "year", "quarter"]
    articles_df = sum_measures_by(star, *group_cols, "article")
    return top_n_per_group(
        articles_df, group_cols, [F.desc("profit"), "article"], top_n
    ).selectExpr(*group_cols, "place", "article", "profit", "salesunit AS units")


def abc_classification(
    star: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify articles by the cumulative share of positive profit from higher-ranked articles.

    An article is graded A if that share is below ``a_percent``, B if it is below ``b_percent``, and
    C otherwise. Articles without a positive profit are graded C and have a null ``place``.
    """
    articles_df = sum_measures_by(star, "article").selectExpr(
        "article", "profit", "profit > 0 AS earns"
    )
    ranked_df = rank_in_groups(
        articles_df, ["earns"], [F.desc("profit"), "article"], weight="profit"
    )
    percent_before = "(running_weight - profit) * 100"
    grade = f"""CASE WHEN earns AND {percent_before} < group_weight * {a_percent} THEN 'A'
                     WHEN earns AND {percent_before} < group_weight * {b_percent} THEN 'B'
                     ELSE 'C' END"""
    return ranked_df.select(
        "article",
        "profit",
        F.expr("IF(earns, rank, NULL) AS place"),
        safe_divide("IF(earns, running_weight, NULL)", "group_weight").alias(
            "cumulative_share"
        ),
        F.expr(f"{grade} AS grade"),
    )


def dormant_articles(
    star: DataFrame, articles_df: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return articles that never sold or had no sales in the last ``idle_days`` days of data."""
    shop_activity_df = star.groupBy("article", "shop").agg(
        F.expr("max(day) FILTER (WHERE salesunit > 0) AS last_sold"),
        F.expr("max(day) AS last_fact"),
    )
    activity_df = checkpoint(
        shop_activity_df.groupBy("article").agg(
            F.expr("count(last_sold) AS shops"),
            F.expr("max(last_sold) AS last_sold"),
            F.expr("max(last_fact) AS last_fact"),
        )
    )
    as_of_date = activity_df.agg(F.max("last_fact")).scalar()
    return (
        articles_df.join(activity_df, "article", "left")
        .withColumn("idle_days", F.datediff(as_of_date, "last_sold"))
        .where(f"last_sold IS NULL OR idle_days >= {idle_days}")
        .selectExpr(
            "article",
            "category",
            "price",
            "last_sold",
            "idle_days",
            "coalesce(shops, 0) AS shops",
        )
    )


def article_launch_cohorts(star: DataFrame) -> DataFrame:
    """Group articles into cohorts by quarter of first sale and return quarterly cohort metrics."""
    sales_df = filter_purchases(star).withColumn(
        "quarter_start", F.trunc("day", "quarter")
    )
    cohorts_df = (
        sum_measures_by(sales_df, "article", "quarter_start")
        .withColumn(
            "cohort_start", F.expr("min(quarter_start) OVER (PARTITION BY article)")
        )
        .withColumn(
            "age", F.expr("int(months_between(quarter_start, cohort_start) / 3)")
        )
        .groupBy("cohort_start", "age")
        .agg(
            F.expr("count(*) AS active_articles"),
            F.expr("sum(salesunit) AS units"),
            F.expr("sum(profit) AS profit"),
        )
    )
    # Every article in a cohort is active at age 0, so the maximum active count is the cohort size.
    cohort_size = F.expr("max(active_articles) OVER (PARTITION BY cohort_start)")
    return cohorts_df.withColumn("cohort_articles", cohort_size).select(
        "cohort_start",
        "age",
        "cohort_articles",
        "active_articles",
        safe_divide("active_articles", "cohort_articles").alias("active_share"),
        "units",
        "profit",
    )
