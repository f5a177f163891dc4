"""Daily demand forecasts per shop and article.

A category's monthly forecast is allocated to days by weekday, to shops by recent sales, and across
a shop's assortment by local and overall article popularity. Each step only disaggregates the
previous one, so the forecasts sum consistently at every position of the cube.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.calendar import month_number
from starcube.model import LEAF, LOCATION, PRODUCT, Dimension
from starcube.models.forecasting import forecast_category_units
from starcube.operators.cleaning import add_calendar
from starcube.operators.crosstab import sum_units_by
from starcube.operators.joins import prepare_skew_join_lookup
from starcube.operators.ordering import rank_in_groups, repeat_rows
from starcube.operators.star import filter_purchases
from starcube.runtime import checkpoint, run_concurrently, stage

# Half-life of the exponential decay applied to past sales.
_HALF_LIFE_DAYS = 180

# Prior strength: a shop's own sales of an article outweigh the article's overall popularity once
# about this many units are expected.
_POPULARITY_WEIGHT = 30

# Much demand is for articles that a shop has not sold yet. Its assortment therefore includes this
# many of a category's most popular articles for each article it has sold in that category.
_POPULAR_PER_SOLD = 2

# A category's articles are grouped into blocks by rank, with one bit of a bigint mask per article.
_RANKS_PER_BLOCK = 64
_BLOCK_EXPR = f"1 + rank div {_RANKS_PER_BLOCK} AS block"
_BIT_INDEX_EXPR = f"int(rank % {_RANKS_PER_BLOCK})"

# Compact join keys for a shop-category pair (a "shelf") and for an article.
_SHOP_CATEGORY_KEY = ["shop_number", "category"]
_ARTICLE_KEY = ["category", "rank"]


def forecast_daily_category_units(
    sales_df: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Forecast daily ``category_units`` by allocating the monthly forecast with weekday factors."""
    daily_df = checkpoint(
        sum_units_by(sales_df, "category", "day").withColumn(
            "number", month_number("day")
        )
    )
    last_day = first_day + timedelta(days - 1)
    origin, last_month = (
        day.year * 12 + day.month - 1 for day in (first_day, last_day)
    )
    factors = (
        f"7 * sum(IF(weekday(day) = {index}, units, 0)) / sum(units)"
        for index in range(7)
    )
    profiles_df = daily_df.groupBy("category").agg(
        F.expr(f"array({', '.join(factors)}) AS weekday_factors"),
        F.expr(f"sum(units) / datediff(DATE '{first_day}', min(day)) AS mean_day"),
    )
    # A category with under a month of history has no monthly forecast, so use its daily mean.
    daily_baseline = "coalesce(category_units / day(last_day(day)), mean_day)"
    units = f"{daily_baseline} * weekday_factors[weekday(day)]"
    return (
        profiles_df.selectExpr(
            "*", f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS day"
        )
        .withColumn("number", month_number("day"))
        .join(
            forecast_category_units(daily_df, origin, last_month - origin + 1),
            ["category", "number"],
            "left",
        )
        .selectExpr("category", "day", f"{units} AS category_units")
    )


def _aggregate_recent_units(ranges: DataFrame, dimension: Dimension) -> DataFrame:
    """Sum ``recent`` units per shop or article, keeping the ancestors from its latest sale."""
    ancestors = ", ".join(dimension.levels[:-1])
    members_df = ranges.groupBy(dimension.leaf).agg(
        F.expr(f"max(struct(last_sold, {ancestors})) AS newest"),
        F.expr("sum(recent) AS recent"),
    )
    return stage(members_df.select("*", "newest.*").select(*dimension.levels, "recent"))


def _build_popularity_blocks(sold: DataFrame, shelves: DataFrame) -> DataFrame:
    """Build rank blocks up to each shop-category's ``depth``; ``taken`` masks the sold articles."""
    block_counts_df = shelves.selectExpr(
        *_SHOP_CATEGORY_KEY, f"1 + depth div {_RANKS_PER_BLOCK} AS blocks"
    )
    bitmasks_df = sold.groupBy(*_SHOP_CATEGORY_KEY, F.expr(_BLOCK_EXPR)).agg(
        F.expr(f"bit_or(shiftleft(1L, {_BIT_INDEX_EXPR})) AS taken")
    )
    blocks = repeat_rows(block_counts_df, "blocks", "block").join(
        bitmasks_df, [*_SHOP_CATEGORY_KEY, "block"], "left"
    )
    return stage(
        blocks.selectExpr(*_SHOP_CATEGORY_KEY, "block", "coalesce(taken, 0) AS taken")
    )


def _build_shop_article_pairs(
    sold: DataFrame, blocks: DataFrame, shelves: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the sold and popular articles per shop and category, with their ``recent`` units.

    Rows include the columns of ``shelves`` and ``articles``. Unsold articles make up most rows, so
    they are exploded after the joins to avoid shuffling them.
    """
    article_list = F.collect_list(F.struct(*articles.drop("category").columns)).alias(
        "listed"
    )
    article_blocks_df = articles.groupBy("category", F.expr(_BLOCK_EXPR)).agg(
        article_list
    )
    unsold_pairs_df = (
        blocks.join(shelves, _SHOP_CATEGORY_KEY)
        .join(prepare_skew_join_lookup(article_blocks_df), ["category", "block"])
        .selectExpr("*", "inline(listed)", "0D AS recent")
        .where(f"rank <= depth AND bit_get(taken, {_BIT_INDEX_EXPR}) = 0")
    )
    sold_pairs_df = sold.join(shelves, _SHOP_CATEGORY_KEY).join(articles, _ARTICLE_KEY)
    return sold_pairs_df.union(unsold_pairs_df.select(*sold_pairs_df.columns))


def _compute_leaf_shares(sales_df: DataFrame, first_day: date) -> DataFrame:
    """Compute the ``share`` of category demand for each article in a shop's assortment."""
    half_lives = f"least(datediff(DATE '{first_day}', day) / {_HALF_LIFE_DAYS}, 100)"
    assortment_df = stage(
        sales_df.groupBy(*LOCATION.levels, *PRODUCT.levels).agg(
            F.expr(f"sum(salesunit * pow(0.5, {half_lives})) AS recent"),
            F.expr("max(day) AS last_sold"),
        )
    )
    jobs = (
        partial(_aggregate_recent_units, assortment_df, dimension)
        for dimension in (LOCATION, PRODUCT)
    )
    shops_df, articles_df = run_concurrently(sales_df.sparkSession, *jobs)
    ranked_df = rank_in_groups(
        articles_df, ["category"], [F.desc("recent"), "article"], "recent"
    )
    popularity_df = stage(
        ranked_df.where("article IS NOT NULL").selectExpr(
            *PRODUCT.levels,
            "rank",
            "group_weight AS category_recent",
            "recent / group_weight AS appeal",
        )
    )
    shops_df = stage(
        shops_df.drop("recent").withColumn(
            "shop_number", F.monotonically_increasing_id()
        )
    )
    sold_df = stage(
        assortment_df.select("shop", "article", "recent")
        .join(shops_df, "shop")
        .join(popularity_df, "article")
        .groupBy(*_SHOP_CATEGORY_KEY, "rank")
        .agg(F.expr("sum(recent) AS recent"))
    )
    shop_categories_df = stage(
        sold_df.groupBy(*_SHOP_CATEGORY_KEY).agg(
            F.expr(f"{_POPULAR_PER_SOLD} * count(*) AS depth"),
            F.expr("sum(recent) AS shop_recent"),
        )
    )
    build_pairs = partial(
        _build_shop_article_pairs,
        sold_df,
        _build_popularity_blocks(sold_df, shop_categories_df),
    )

    # The prior is what the shop would sell if it followed the category's overall article mix. The
    # smoothed rate moves towards the observed sales as evidence accumulates.
    expected = "shop_recent * appeal"
    rate = f"{expected} * (recent + {_POPULARITY_WEIGHT}) / ({expected} + {_POPULARITY_WEIGHT})"
    # Normalising only per shop would overestimate articles that many shops carry. Scale the rates
    # to match the recent units of each article, and then of each shop-category pair.
    factor = F.expr(f"sum(recent) / sum({rate}) AS article_factor")
    factors_df = (
        build_pairs(shop_categories_df, popularity_df)
        .groupBy(*_ARTICLE_KEY)
        .agg(factor)
    )
    popularity_df = stage(popularity_df.join(factors_df, _ARTICLE_KEY))
    factor = F.expr(f"sum(recent) / sum({rate} * article_factor) AS shelf_factor")
    factors_df = (
        build_pairs(shop_categories_df, popularity_df)
        .groupBy(*_SHOP_CATEGORY_KEY)
        .agg(factor)
    )
    shop_categories_df = stage(
        shop_categories_df.join(factors_df, _SHOP_CATEGORY_KEY).join(
            shops_df, "shop_number"
        )
    )
    share = f"{rate} * article_factor * shelf_factor / category_recent"
    return build_pairs(shop_categories_df, popularity_df).withColumn(
        "share", F.expr(share)
    )


def forecast_leaf_demand(
    star: DataFrame, days: int = 7, first_day: date | None = None
) -> DataFrame:
    """Forecast units per shop, article and day.

    A category's demand is fully allocated to the articles each shop has ever sold, plus at most
    twice as many popular ones. Rows include all twelve levels; sum them for any coarser forecast.
    The forecast starts on ``first_day``, by default the day after the last sale, and uses only data
    before that date.
    """
    if not 0 < days <= 300:
        raise ValueError("a daily forecast covers between one and 300 days")
    sales_df = filter_purchases(star)
    if first_day is None:
        first_day = (sales_df.agg(F.max("day")).first()[0] or date.min) + timedelta(1)
    sales_df = sales_df.where(f"day < DATE '{first_day}'")
    shares_df, demand_df = run_concurrently(
        star.sparkSession,
        lambda: _compute_leaf_shares(sales_df, first_day),
        lambda: stage(forecast_daily_category_units(sales_df, first_day, days)),
    )
    return add_calendar(shares_df.join(demand_df, "category")).selectExpr(
        *LEAF.path_levels, "share * category_units AS forecast_units"
    )
